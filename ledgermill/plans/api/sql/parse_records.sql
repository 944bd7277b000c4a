WITH
    delivered AS (
        SELECT
            url,
            attempt,
            kind,
            if(json_valid(body), body, NULL)
                -> if(kind = 'actions', '$.actions', '$._embedded.records') AS listed
        FROM api_responses
        WHERE status = 200 AND kind IN ('actions', 'effects')
    ),
    elements AS (
        SELECT
            url,
            attempt,
            kind,
            unnest(json_extract(listed, '$[*]')) AS element,
            generate_subscripts(json_extract(listed, '$[*]'), 1) AS place
        FROM delivered
        WHERE json_type(listed) = 'ARRAY'
    )
SELECT
    url,
    attempt,
    place::INTEGER AS position,
    false AS rejected,
    element ->> if(kind = 'actions', 'index', 'paging_token') AS record_id,
    element ->> if(kind = 'actions', 'call_operation_type', 'type') AS record_type,
    element::VARCHAR AS record
FROM elements
UNION ALL
SELECT url, attempt, 0, true, NULL, NULL, NULL
FROM delivered
WHERE json_type(listed) IS DISTINCT FROM 'ARRAY'
