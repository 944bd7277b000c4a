WITH
    stored (range_start, table_name, ledger) AS (
        SELECT range_start, 'ledgers', sequence FROM (${stellar_ledgers})
        UNION ALL SELECT range_start, 'transactions', ledger FROM (${stellar_transactions})
        UNION ALL SELECT range_start, 'operations', ledger FROM (${stellar_operations})
        UNION ALL SELECT range_start, 'effects', ledger FROM (${stellar_effects})
        UNION ALL SELECT range_start, 'trades', ledger FROM (${stellar_trades})
    ),
    expected AS (
        SELECT DISTINCT
            range_start,
            unnest(['ledgers', 'transactions', 'operations', 'effects', 'trades']) AS table_name
        FROM (${stellar_due_ledgers})
    )
SELECT
    range_start,
    table_name,
    count(ledger) AS row_count,
    min(ledger) AS first_ledger,
    max(ledger) AS last_ledger
FROM expected LEFT JOIN stored USING (range_start, table_name)
GROUP BY ALL
