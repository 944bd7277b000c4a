-- The usage table by the legacy rules, from the relations "parsed" and "balance".
SELECT
    date,
    'XRP' AS network,
    'xrp' AS slug,
    if(any_active, active, 0) AS active_addresses,
    ifnull(newcomers, 0) AS new_addresses,
    if(any_active AND newcomers > 0, active - newcomers, 0) AS returning_addresses,
    ifnull(total, 0) AS total_transactions,
    ifnull(successful, 0) AS successful_transactions,
    if(any_successful, total - successful, 0) AS unsuccessful_transactions,
    ifnull(fees, 0) AS transaction_fees,
    'XRP' AS transaction_fee_token,
    ifnull(active_contracts, 0) AS active_contracts,
    NULL::BIGINT AS total_contract_calls,
    NULL::BIGINT AS new_contracts_called,
    NULL::BIGINT AS returning_contracts_called,
    NULL::BIGINT AS unique_contract_callers,
    ifnull(created, 0) AS new_contracts_deployed
FROM (${calendar_of_parsed})
LEFT JOIN (${xrp_days_of_parsed}) USING (date)
LEFT JOIN balance USING (date)
LEFT JOIN (
    SELECT date, count(account) AS newcomers
    FROM (SELECT account, min(date) AS date FROM parsed GROUP BY account)
    GROUP BY date
) USING (date)
