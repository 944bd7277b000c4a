SELECT
    consensus_timestamp,
    range_start,
    row_number() OVER (PARTITION BY range_start ORDER BY consensus_timestamp) AS position,
    transaction_id, transaction_hash, tx.name, result, entity_id, node, charged_tx_fee, nonce,
    scheduled, memo_base64, transfers
FROM (${hedera_distinct_transactions}) AS tx
JOIN (${hedera_blocks}) ON consensus_timestamp BETWEEN timestamp_from AND timestamp_to
