-- The transactions of the ledgers in the relation "taken".
SELECT
    paging_token,
    range_start,
    row_number() OVER (PARTITION BY range_start ORDER BY paging_token::BIGINT) AS position,
    id,
    ledger,
    created_at::TIMESTAMP AS created_at,
    successful, source_account, fee_account, fee_charged, tx.operation_count, memo,
    preconditions.timebounds.max_time::DECIMAL(20, 0) AS max_time
FROM (SELECT DISTINCT * FROM xlm_transactions) AS tx JOIN taken ON ledger = sequence
