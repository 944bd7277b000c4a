SELECT DISTINCT
    consensus_timestamp, transaction_id, contract_id, from_address, to_address, hash, status,
    function_parameters, call_result, amount, gas_limit, gas_used, created_contract_ids
FROM (${hedera_distinct_transactions}) AS tx
JOIN hbar_results ON "timestamp" = consensus_timestamp AND contract_id = entity_id
WHERE tx.result = 'SUCCESS'
    AND name IN ('CONTRACTCREATEINSTANCE', 'CONTRACTCALL', 'ETHEREUMTRANSACTION')
