SELECT account, min(date) AS date, min(load_no) AS load_no
FROM (${xrp_appended_rows})
WHERE account IS NOT NULL
GROUP BY account
