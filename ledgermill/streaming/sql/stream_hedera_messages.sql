SELECT
    url,
    attempt,
    body ->> 'consensus_timestamp' AS consensus_timestamp,
    body ->> 'topic_id' AS topic_id,
    (body ->> 'sequence_number')::BIGINT AS sequence_number,
    body ->> 'payer_account_id' AS payer_account_id,
    body ->> 'message' AS message
FROM (${api_answers})
WHERE kind = 'message'
