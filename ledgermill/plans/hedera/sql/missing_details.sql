WITH
    served (target, consensus_timestamp) AS (
        SELECT 'messages', consensus_timestamp FROM (${hedera_messages})
        UNION ALL SELECT 'tokens', consensus_timestamp FROM (${hedera_tokens})
        UNION ALL SELECT 'contracts', consensus_timestamp FROM (${hedera_contracts})
        UNION ALL SELECT 'contract_results', consensus_timestamp FROM (${hedera_contract_results})
        UNION ALL SELECT 'state_proofs', consensus_timestamp FROM (${hedera_state_proofs})
    ),
    unserved AS (
        SELECT
            *,
            if(
                target = 'messages',
                '/api/v1/topics/messages/' || request_key,
                '/api/v1/transactions/' || request_key || '/stateproof'
            ) AS wanted_url
        FROM (${successful_keys}) ANTI JOIN served USING (target, consensus_timestamp)
        WHERE target NOT IN ('contract_states', 'contract_actions')
    )
SELECT
    target,
    consensus_timestamp,
    request_key,
    CASE
        WHEN target IN ('tokens', 'contracts') THEN 'no_version'
        WHEN target <> 'contract_results'
            THEN if(wanted_url IN (SELECT url FROM api_responses), 'failed', 'not_requested')
        WHEN consensus_timestamp IN (SELECT "timestamp" FROM hbar_results) THEN 'other_contract'
        ELSE 'no_result'
    END AS reason
FROM unserved
