WITH transactions AS (${stellar_transactions}), operations AS (${stellar_operations})
SELECT
    sequence,
    range_start,
    (SELECT count(*) FROM transactions WHERE ledger = sequence) AS stored_transactions,
    (SELECT count(*) FROM operations WHERE ledger = sequence) AS stored_operations
FROM (${stellar_due_ledgers})
