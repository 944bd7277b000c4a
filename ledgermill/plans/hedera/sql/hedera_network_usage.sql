WITH
    flagged AS (
        SELECT
            *,
            result = 'SUCCESS' AS won,
            if(won AND name IN ('CONTRACTCALL', 'ETHEREUMTRANSACTION'), entity_id, NULL) AS callee
        FROM (${hedera_distinct_transactions})
    ),
    parsed AS (
        SELECT
            *,
            date = min(date) OVER (PARTITION BY payer) AS payer_is_new,
            date = min(date) OVER (PARTITION BY callee) AS callee_is_new
        FROM flagged
    )
SELECT
    date,
    'Hedera' AS network,
    'hedera' AS slug,
    count(DISTINCT payer) AS active_addresses,
    count(DISTINCT payer) FILTER (payer_is_new) AS new_addresses,
    count(DISTINCT payer) FILTER (NOT payer_is_new) AS returning_addresses,
    count(won) AS total_transactions,
    count(*) FILTER (won) AS successful_transactions,
    count(*) FILTER (NOT won) AS unsuccessful_transactions,
    (ifnull(sum(charged_tx_fee), 0)::DECIMAL(29, 0) * 0.00000001)::DECIMAL(38, 8)
        AS transaction_fees,
    'HBAR' AS transaction_fee_token,
    (sum(
        count(*) FILTER (won AND name = 'CONTRACTCREATEINSTANCE')
        - count(*) FILTER (won AND name = 'CONTRACTDELETEINSTANCE')
    ) OVER (ORDER BY date))::BIGINT AS active_contracts,
    count(callee) AS total_contract_calls,
    count(DISTINCT callee) FILTER (callee_is_new) AS new_contracts_called,
    count(DISTINCT callee) FILTER (NOT callee_is_new) AS returning_contracts_called,
    count(DISTINCT payer) FILTER (callee IS NOT NULL) AS unique_contract_callers,
    count(*) FILTER (won AND name = 'CONTRACTCREATEINSTANCE') AS new_contracts_deployed
FROM (${calendar_of_parsed}) LEFT JOIN parsed USING (date)
GROUP BY date
