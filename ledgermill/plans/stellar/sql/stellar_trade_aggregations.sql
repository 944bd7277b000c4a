SELECT
    if(base_asset_type = 'native', 'native', concat(base_asset_code, ':', base_asset_issuer))
        AS base_asset,
    if(
        counter_asset_type = 'native',
        'native',
        concat(counter_asset_code, ':', counter_asset_issuer)
    ) AS counter_asset,
    date_trunc('hour', ledger_close_time) AS hour_start,
    count(*) AS trades,
    sum(base_amount) AS base_volume,
    sum(counter_amount) AS counter_volume,
    counter_volume::DOUBLE / nullif(base_volume, 0)::DOUBLE AS average_price,
    first(rate ORDER BY token, token_order) FILTER (rate IS NOT NULL) AS open_price,
    max(rate) AS high_price,
    min(rate) AS low_price,
    last(rate ORDER BY token, token_order) FILTER (rate IS NOT NULL) AS close_price
FROM (
    SELECT *, price.n / nullif(price.d, 0) AS rate
    FROM (${stellar_fetched_trades})
    QUALIFY fetched_for = max(fetched_for) OVER (PARTITION BY paging_token)
)
GROUP BY base_asset, counter_asset, hour_start
