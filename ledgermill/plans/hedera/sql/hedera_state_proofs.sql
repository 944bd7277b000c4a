SELECT
    consensus_timestamp,
    request_key AS transaction_id,
    (body ->> 'version')::BIGINT AS version,
    (body -> 'address_books')::VARCHAR[] AS address_books,
    body ->> '$.record_file.record_stream_object' AS record_stream_object,
    (body -> '$.record_file.hashes_before')::VARCHAR[] AS hashes_before,
    (body -> '$.record_file.hashes_after')::VARCHAR[] AS hashes_after,
    list_sort([
        {'node': entry.key, 'signature': entry.value}
        FOR entry IN map_entries((body -> 'signature_files')::MAP(VARCHAR, VARCHAR))
    ]) AS signature_files
FROM (${successful_keys})
JOIN (${api_answers}) ON url = '/api/v1/transactions/' || request_key || '/stateproof'
WHERE target = 'state_proofs'
