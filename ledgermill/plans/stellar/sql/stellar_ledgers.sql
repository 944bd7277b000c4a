SELECT DISTINCT
    sequence,
    2 + 720 * floor((sequence - 2) / 720)::BIGINT AS range_start,
    paging_token::BIGINT AS token,
    hash,
    prev_hash,
    closed_at::TIMESTAMP AS closed_at,
    successful_transaction_count, failed_transaction_count, operation_count, tx_set_operation_count,
    total_coins::DECIMAL(19, 7) AS total_coins,
    fee_pool::DECIMAL(19, 7) AS fee_pool,
    protocol_version
FROM xlm_ledgers
