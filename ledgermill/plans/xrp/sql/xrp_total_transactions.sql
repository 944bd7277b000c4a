SELECT
    date,
    count(hash) AS total_transactions,
    (sum(fee)::DECIMAL(30, 0) * 0.000001)::DECIMAL(38, 6) AS transaction_fees
FROM (${xrp_loaded_rows})
GROUP BY date
