SELECT
    network,
    grain,
    period_start,
    count(*) FILTER (counted) AS total_transactions,
    count(*) FILTER (counted AND successful) AS successful_transactions,
    ifnull(sum(fee::DECIMAL(19, 0) * unit), 0)::DECIMAL(38, 8) AS transaction_fees,
    count(DISTINCT payer) AS active_addresses,
    count(DISTINCT payer) FILTER (period_start = first_period) AS new_addresses
FROM (
    SELECT
        *,
        date_trunc(grain, date)::DATE AS period_start,
        min(period_start) OVER (PARTITION BY network, grain, payer) AS first_period
    FROM (SELECT *, unnest(['day', 'week', 'month']) AS grain FROM (${network_activity}))
)
GROUP BY network, grain, period_start
