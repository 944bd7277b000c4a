WITH starts AS (
    SELECT DISTINCT
        request_key AS transaction_id,
        '/api/v1/contracts/results/' || request_key || '/actions' AS start_url
    FROM (${successful_keys})
    WHERE target = 'contract_actions'
)
SELECT
    transaction_id,
    position,
    record ->> 'timestamp' AS consensus_timestamp,
    (record ->> 'index')::BIGINT AS action_index,
    (record ->> 'call_depth')::BIGINT AS call_depth,
    record ->> 'call_type' AS call_type,
    record ->> 'call_operation_type' AS call_operation_type,
    record ->> 'caller' AS caller,
    record ->> 'recipient' AS recipient,
    (record ->> 'gas')::BIGINT AS gas,
    (record ->> 'gas_used')::BIGINT AS gas_used,
    (record ->> 'value')::BIGINT AS value,
    record ->> 'input' AS input,
    record ->> 'result_data_type' AS result_data_type
FROM starts JOIN (${api_records_of_starts}) USING (start_url)
