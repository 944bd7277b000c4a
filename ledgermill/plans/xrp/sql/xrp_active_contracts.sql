WITH parsed AS (${xrp_loaded_rows})
SELECT
    date,
    created - closed AS daily_change,
    (sum(created - closed) OVER (ORDER BY date))::BIGINT AS active_contracts
FROM (${xrp_days_of_parsed})
WHERE any_created AND any_closed
