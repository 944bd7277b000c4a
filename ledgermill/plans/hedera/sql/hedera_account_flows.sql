SELECT
    account,
    asset,
    date,
    count(*) AS legs,
    sum(greatest(amount, 0))::DECIMAL(38, 0) AS inflow,
    (-sum(least(amount, 0)))::DECIMAL(38, 0) AS outflow,
    (sum(sum(amount)) OVER (PARTITION BY account, asset ORDER BY date))::DECIMAL(38, 0)
        AS running_net
FROM (
    SELECT *, CASE kind WHEN 'hbar' THEN 'HBAR' WHEN 'token' THEN token_id END AS asset
    FROM (${hedera_transfers})
)
JOIN (${hedera_distinct_transactions}) USING (consensus_timestamp)
WHERE account IS NOT NULL AND asset IS NOT NULL AND amount IS NOT NULL
GROUP BY account, asset, date
