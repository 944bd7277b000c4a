SELECT
    url,
    place::INTEGER AS position,
    record ->> 'id' AS id,
    record ->> 'type' AS type,
    record ->> 'account' AS account,
    record ->> 'amount' AS amount,
    record ->> 'asset_type' AS asset_type,
    record ->> 'asset_code' AS asset_code,
    record ->> 'starting_balance' AS starting_balance,
    record ->> 'limit' AS trust_limit,
    record ->> 'home_domain' AS home_domain,
    record ->> 'name' AS name,
    (record ->> 'weight')::BIGINT AS weight
FROM (
    SELECT url, unnest(records) AS record, generate_subscripts(records, 1) AS place
    FROM (
        SELECT url, json_extract(body, '$._embedded.records[*]') AS records
        FROM (${api_answers})
        WHERE kind = 'effects'
    )
)
