SELECT
    consensus_timestamp,
    transaction_id,
    number AS block_number,
    hash AS block_hash,
    CASE WHEN number IS NOT NULL
        THEN row_number() OVER (PARTITION BY number ORDER BY consensus_timestamp) - 1
    END AS index_in_block
FROM (${hedera_distinct_transactions})
LEFT JOIN (${hedera_blocks}) ON consensus_timestamp BETWEEN timestamp_from AND timestamp_to
