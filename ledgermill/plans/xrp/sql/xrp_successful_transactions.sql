SELECT date, count(hash) AS successful_transactions
FROM (${xrp_loaded_rows})
WHERE transaction_result = 'tesSUCCESS'
GROUP BY date
