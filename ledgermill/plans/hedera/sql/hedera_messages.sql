SELECT
    consensus_timestamp,
    body ->> 'topic_id' AS topic_id,
    (body ->> 'sequence_number')::BIGINT AS sequence_number,
    body ->> 'payer_account_id' AS payer_account_id,
    body ->> 'message' AS message,
    body ->> 'running_hash' AS running_hash,
    (body ->> 'running_hash_version')::BIGINT AS running_hash_version,
    (body ->> '$.chunk_info.number')::BIGINT AS chunk_number,
    (body ->> '$.chunk_info.total')::BIGINT AS chunk_total
FROM (${successful_keys})
JOIN (${api_answers}) ON url = '/api/v1/topics/messages/' || request_key
WHERE target = 'messages'
