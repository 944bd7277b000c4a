WITH parsed AS (
    SELECT *, date = min(date) OVER (PARTITION BY payer) AS payer_is_new
    FROM (${stellar_distinct_transactions})
)
SELECT
    date,
    'Stellar' AS network,
    'stellar' AS slug,
    count(DISTINCT payer) AS active_addresses,
    count(DISTINCT payer) FILTER (payer_is_new) AS new_addresses,
    count(DISTINCT payer) FILTER (NOT payer_is_new) AS returning_addresses,
    count(successful) AS total_transactions,
    count(*) FILTER (successful) AS successful_transactions,
    count(*) FILTER (NOT successful) AS unsuccessful_transactions,
    (ifnull(sum(fee_charged), 0)::DECIMAL(29, 0) * 0.0000001)::DECIMAL(38, 7) AS transaction_fees,
    'XLM' AS transaction_fee_token,
    NULL::BIGINT AS active_contracts,
    NULL::BIGINT AS total_contract_calls,
    NULL::BIGINT AS new_contracts_called,
    NULL::BIGINT AS returning_contracts_called,
    NULL::BIGINT AS unique_contract_callers,
    NULL::BIGINT AS new_contracts_deployed
FROM (${calendar_of_parsed}) LEFT JOIN parsed USING (date)
GROUP BY date
