WITH
    daily AS (
        SELECT 'xrp_network_usage' AS table_name, * FROM (${xrp_network_usage})
        UNION ALL BY NAME
        SELECT 'xrp_consensus' AS table_name, * FROM (${xrp_consensus})
    ),
    metrics AS (
        SELECT unnest([
            'active_addresses', 'new_addresses', 'returning_addresses', 'total_transactions',
            'successful_transactions', 'unsuccessful_transactions', 'transaction_fees',
            'active_contracts', 'new_contracts_deployed'
        ]) AS metric
    ),
    tests (table_name, column_name, test, accepted) AS (
        SELECT unnest(['xrp_network_usage', 'xrp_consensus']), * FROM (
            VALUES
            ('date', 'unique', NULL),
            ('date', 'not_null', NULL),
            ('network', 'accepted_values', 'XRP'),
            ('slug', 'accepted_values', 'xrp')
        )
        UNION ALL
        SELECT 'xrp_network_usage', 'transaction_fee_token', 'accepted_values', 'XRP'
        UNION ALL
        SELECT 'xrp_network_usage', metric, unnest(['not_null', 'accepted_range']), NULL
        FROM metrics
    ),
    seen AS (
        SELECT tests.*, to_json(daily) ->> column_name AS found, count(daily.table_name) AS times
        FROM tests LEFT JOIN daily USING (table_name)
        GROUP BY ALL
    )
SELECT
    table_name,
    column_name,
    test,
    sum(CASE
        WHEN test = 'unique' AND found IS NOT NULL AND times > 1 THEN 1
        WHEN test = 'not_null' AND found IS NULL THEN times
        WHEN test = 'accepted_values' AND found <> accepted THEN times
        WHEN test = 'accepted_range' AND try_cast(found AS DOUBLE) < 0 THEN times
        ELSE 0
    END)::BIGINT AS violations,
    sum(times)::BIGINT AS rows_checked,
    violations = 0 AS passed
FROM seen
GROUP BY table_name, column_name, test
