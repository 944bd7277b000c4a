SELECT account, min(date) AS first_date, max(date) AS last_date, count(hash) AS transactions
FROM (${xrp_loaded_rows})
WHERE account IS NOT NULL
GROUP BY account
