SELECT
    consensus_timestamp, slot, contract_id, value_written AS value, valid_from AS written_timestamp
FROM (${successful_keys})
JOIN (${hedera_state_changes})
    ON request_key = contract_id
    AND consensus_timestamp >= valid_from
    AND (valid_to IS NULL OR consensus_timestamp < valid_to)
WHERE target = 'contract_states'
