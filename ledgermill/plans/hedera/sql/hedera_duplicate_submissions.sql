SELECT
    transaction_id,
    count(*) FILTER (duplicate) AS duplicates,
    ifnull(sum(charged_tx_fee) FILTER (duplicate), 0)::BIGINT AS duplicate_fees,
    max(consensus_timestamp) FILTER (duplicate) AS last_duplicate_timestamp,
    min(consensus_timestamp) FILTER (candidate) AS original_timestamp,
    first(result ORDER BY consensus_timestamp) FILTER (candidate) AS original_result,
    first(node ORDER BY consensus_timestamp) FILTER (candidate) AS original_node
FROM (
    SELECT
        *,
        result = 'DUPLICATE_TRANSACTION' AS duplicate,
        NOT duplicate AND nonce = 0 AND NOT scheduled AS candidate
    FROM (${hedera_distinct_transactions})
)
GROUP BY transaction_id
HAVING duplicates > 0
