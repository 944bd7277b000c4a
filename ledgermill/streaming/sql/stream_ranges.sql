SELECT
    consensus_timestamp, range_start, number AS block_number, transaction_id, tx.name, result,
    charged_tx_fee
FROM (${hedera_distinct_transactions}) AS tx
JOIN (${hedera_due_blocks}) ON consensus_timestamp BETWEEN timestamp_from AND timestamp_to
