SELECT
    date,
    entity_id AS contract_id,
    count(*) AS calls,
    count(*) FILTER (tx.result <> 'SUCCESS') AS failed_calls,
    count(DISTINCT payer) AS callers,
    ifnull(sum(run.gas_used), 0)::BIGINT AS gas_used,
    count(*) - count(run."timestamp") AS calls_without_result,
    rank() OVER (PARTITION BY date ORDER BY ifnull(sum(run.gas_used), 0) DESC) AS gas_rank
FROM (${hedera_distinct_transactions}) AS tx
LEFT JOIN (SELECT DISTINCT * FROM hbar_results) AS run
    ON run."timestamp" = consensus_timestamp AND run.contract_id = entity_id
WHERE name IN ('CONTRACTCALL', 'ETHEREUMTRANSACTION')
    AND entity_id IS NOT NULL
    AND tx.result <> 'DUPLICATE_TRANSACTION'
GROUP BY date, entity_id
