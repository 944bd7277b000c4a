WITH
    parsed AS (${xrp_loaded_rows}),
    arrivals AS (
        SELECT date, count(*) AS newcomers FROM (${incremental_first_seen_corrected}) GROUP BY date
    )
SELECT
    date,
    'XRP' AS network,
    'xrp' AS slug,
    ifnull(active, 0) AS active_addresses,
    ifnull(newcomers, 0) AS new_addresses,
    active_addresses - new_addresses AS returning_addresses,
    ifnull(total, 0) AS total_transactions,
    ifnull(successful, 0) AS successful_transactions,
    total_transactions - successful_transactions AS unsuccessful_transactions,
    ifnull(fees, 0) AS transaction_fees,
    'XRP' AS transaction_fee_token,
    (sum(created - closed) OVER (ORDER BY date))::BIGINT AS active_contracts,
    NULL::BIGINT AS total_contract_calls,
    NULL::BIGINT AS new_contracts_called,
    NULL::BIGINT AS returning_contracts_called,
    NULL::BIGINT AS unique_contract_callers,
    ifnull(created, 0) AS new_contracts_deployed
FROM (${calendar_of_parsed})
LEFT JOIN (${xrp_days_of_parsed}) USING (date)
LEFT JOIN arrivals USING (date)
