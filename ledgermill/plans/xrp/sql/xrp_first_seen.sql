SELECT account, min(date) AS date
FROM (${xrp_loaded_rows})
WHERE account IS NOT NULL
GROUP BY account
