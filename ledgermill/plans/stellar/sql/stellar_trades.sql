WITH sound AS (
    SELECT range_start, min(token) AS lowest, max(token) AS highest
    FROM (${stellar_ledgers}) ANTI JOIN (${token_stride_violations}) USING (range_start)
    GROUP BY range_start
)
SELECT
    range_start,
    paging_token,
    row_number() OVER (PARTITION BY range_start ORDER BY token, token_order) AS position,
    token, token_order, ledger, ledger_close_time, trade_type, base_account, counter_account,
    base_asset_code, counter_asset_code, base_amount, counter_amount
FROM (${stellar_fetched_trades}) JOIN sound USING (range_start)
WHERE token >= lowest AND token < highest + 4294967296
