WITH starts AS (
    SELECT
        sequence AS ledger,
        range_start,
        '/ledgers/' || sequence || '/effects?order=asc&limit=200&include_failed=true' AS start_url
    FROM (${stellar_ledgers})
    WHERE (operation_count = 0 OR tx_set_operation_count = 0) IS NOT TRUE
)
SELECT
    ledger,
    position,
    range_start,
    record ->> 'id' AS id,
    record ->> 'paging_token' AS paging_token,
    record ->> 'account' AS account,
    record ->> 'type' AS type,
    (record ->> 'type_i')::INTEGER AS type_i,
    (record ->> 'created_at')::TIMESTAMP AS created_at,
    (record ->> 'amount')::DECIMAL(19, 7) AS amount,
    (record ->> 'starting_balance')::DECIMAL(19, 7) AS starting_balance,
    record ->> 'asset_type' AS asset_type,
    record ->> 'asset_code' AS asset_code,
    record ->> 'asset_issuer' AS asset_issuer
FROM starts JOIN (${api_records_of_starts}) USING (start_url)
