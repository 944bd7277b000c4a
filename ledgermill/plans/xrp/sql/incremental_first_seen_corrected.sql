SELECT
    account,
    min(loaded.date) AS date,
    min(loaded.load_no) AS inserted_load_no,
    first(loaded.load_no ORDER BY loaded.date, loaded.load_no) AS load_no
FROM (${xrp_loaded_rows}) AS loaded
WHERE account IS NOT NULL AND transaction_type <> 'UNLModify'
GROUP BY account
