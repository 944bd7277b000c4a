-- Each trade once per range whose scan returned it, with its numeric keys.
SELECT DISTINCT
    * REPLACE (
        ledger_close_time::TIMESTAMP AS ledger_close_time,
        base_amount::DECIMAL(19, 7) AS base_amount,
        counter_amount::DECIMAL(19, 7) AS counter_amount
    ),
    fetched_for AS range_start,
    split_part(paging_token, '-', 1)::BIGINT AS token,
    split_part(paging_token, '-', 2)::INTEGER AS token_order,
    token // 4294967296 AS ledger
FROM xlm_trades
