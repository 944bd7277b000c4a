SELECT date, count(DISTINCT account) AS active_addresses
FROM (${xrp_loaded_rows})
WHERE transaction_type <> 'UNLModify'
GROUP BY date
