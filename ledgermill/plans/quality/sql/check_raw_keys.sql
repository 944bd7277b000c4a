WITH
    keys (table_name, key_value, copies, variants) AS (
        SELECT 'xrp_transactions', hash, count(*), count(DISTINCT t)
        FROM xrp_transactions AS t GROUP BY hash
        UNION ALL
        SELECT 'hbar_blocks', number::VARCHAR, count(*), count(DISTINCT t)
        FROM hbar_blocks AS t GROUP BY number
        UNION ALL
        SELECT 'hbar_transactions', consensus_timestamp, count(*), count(DISTINCT t)
        FROM hbar_transactions AS t GROUP BY consensus_timestamp
        UNION ALL
        SELECT 'xlm_ledgers', sequence::VARCHAR, count(*), count(DISTINCT t)
        FROM xlm_ledgers AS t GROUP BY sequence
        UNION ALL
        SELECT 'xlm_transactions', paging_token, count(*), count(DISTINCT t)
        FROM xlm_transactions AS t GROUP BY paging_token
        UNION ALL
        SELECT 'xlm_operations', paging_token, count(*), count(DISTINCT t)
        FROM xlm_operations AS t GROUP BY paging_token
        UNION ALL
        SELECT 'xlm_trades', paging_token, count(*), count(DISTINCT t)
        FROM xlm_trades AS t GROUP BY paging_token
    ),
    checked (table_name, key_column) AS (
        VALUES
        ('xrp_transactions', 'hash'),
        ('hbar_blocks', 'number'),
        ('hbar_transactions', 'consensus_timestamp'),
        ('xlm_ledgers', 'sequence'),
        ('xlm_transactions', 'paging_token'),
        ('xlm_operations', 'paging_token'),
        ('xlm_trades', 'paging_token')
    )
SELECT
    table_name,
    key_column,
    ifnull(sum(copies), 0)::BIGINT AS row_count,
    ifnull(sum(copies) FILTER (key_value IS NULL), 0)::BIGINT AS null_keys,
    count(key_value) AS distinct_keys,
    count(key_value) FILTER (copies > 1) AS repeated_keys,
    count(key_value) FILTER (variants > 1) AS conflicting_keys
FROM checked LEFT JOIN keys USING (table_name)
GROUP BY table_name, key_column
