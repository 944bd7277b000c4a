WITH taken AS (
    SELECT * FROM (${stellar_ledgers})
    WHERE (operation_count = 0 OR tx_set_operation_count = 0) IS NOT TRUE
)
${stellar_operations_of_taken}
