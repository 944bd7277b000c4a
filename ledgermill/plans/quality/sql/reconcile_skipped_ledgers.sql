SELECT
    closed_at::DATE AS date,
    sum(declared)::BIGINT AS transactions,
    sum(if(successful_transaction_count = 0 OR failed_transaction_count = 0, declared, 0))::BIGINT
        AS skipped_transactions,
    sum(attempted)::BIGINT AS operations,
    sum(if(operation_count = 0, attempted, 0))::BIGINT AS skipped_operations
FROM (
    SELECT
        *,
        ifnull(successful_transaction_count, 0) + ifnull(failed_transaction_count, 0) AS declared,
        ifnull(tx_set_operation_count, 0) AS attempted
    FROM (${stellar_ledgers})
)
GROUP BY date
