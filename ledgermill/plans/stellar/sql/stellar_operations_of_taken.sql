-- The operations of the ledgers in the relation "taken".
SELECT
    paging_token,
    range_start,
    row_number() OVER (PARTITION BY range_start ORDER BY paging_token::BIGINT) AS position,
    sequence AS ledger,
    transaction_hash, transaction_successful, type, source_account,
    created_at::TIMESTAMP AS created_at,
    from_account, to_account, asset_type, asset_code, asset_issuer,
    amount::DECIMAL(19, 7) AS amount,
    price::DECIMAL(19, 7) AS price,
    starting_balance::DECIMAL(19, 7) AS starting_balance
FROM (SELECT DISTINCT * FROM xlm_operations)
JOIN taken ON paging_token::BIGINT // 4294967296 = sequence
