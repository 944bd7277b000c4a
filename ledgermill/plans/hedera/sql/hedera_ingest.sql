WITH
    due AS (${hedera_due_blocks}),
    placed AS (
        SELECT range_start, consensus_timestamp FROM (${hedera_transactions})
        WHERE range_start IN (SELECT range_start FROM due)
    ),
    details (table_name, consensus_timestamp) AS (
        SELECT 'transactions', consensus_timestamp FROM placed
        UNION ALL SELECT 'messages', consensus_timestamp FROM (${hedera_messages})
        UNION ALL SELECT 'tokens', consensus_timestamp FROM (${hedera_tokens})
        UNION ALL SELECT 'contracts', consensus_timestamp FROM (${hedera_contracts})
        UNION ALL SELECT 'contract_states', consensus_timestamp FROM (${hedera_contract_states})
        UNION ALL SELECT 'contract_results', consensus_timestamp FROM (${hedera_contract_results})
        UNION ALL SELECT 'state_proofs', consensus_timestamp FROM (${hedera_state_proofs})
    ),
    traced AS (
        SELECT DISTINCT range_start, request_key AS transaction_id
        FROM placed JOIN (${successful_keys}) USING (consensus_timestamp)
        WHERE target = 'contract_actions'
    ),
    stored (range_start, table_name, moment) AS (
        SELECT range_start, 'blocks', timestamp_from FROM due
        UNION ALL
        SELECT range_start, table_name, consensus_timestamp
        FROM placed JOIN details USING (consensus_timestamp)
        UNION ALL
        SELECT range_start, 'contract_actions', consensus_timestamp
        FROM traced JOIN (${hedera_contract_actions}) USING (transaction_id)
    ),
    expected AS (
        SELECT DISTINCT
            range_start,
            unnest([
                'blocks', 'transactions', 'messages', 'tokens', 'contracts', 'contract_states',
                'contract_results', 'contract_actions', 'state_proofs'
            ]) AS table_name
        FROM due
    )
SELECT
    expected.range_start,
    expected.table_name,
    count(stored.table_name) AS row_count,
    min(moment) AS first_timestamp,
    max(moment) AS last_timestamp
FROM expected LEFT JOIN stored USING (range_start, table_name)
GROUP BY ALL
