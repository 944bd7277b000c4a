SELECT * FROM (
    SELECT
        sequence,
        successful_transaction_count + failed_transaction_count AS declared_transactions,
        (SELECT count(DISTINCT paging_token) FROM xlm_transactions WHERE ledger = sequence)
            AS landed_transactions,
        tx_set_operation_count AS declared_operations,
        (
            SELECT count(DISTINCT paging_token) FROM xlm_operations
            WHERE paging_token::BIGINT // 4294967296 = sequence
        ) AS landed_operations
    FROM (${stellar_ledgers})
)
WHERE declared_transactions <> landed_transactions OR declared_operations <> landed_operations
