WITH taken AS (
    SELECT * FROM (${stellar_ledgers})
    WHERE (successful_transaction_count = 0 OR failed_transaction_count = 0) IS NOT TRUE
)
${stellar_transactions_of_taken}
