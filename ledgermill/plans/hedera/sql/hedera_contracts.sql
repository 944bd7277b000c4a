SELECT
    consensus_timestamp, contract_id, timestamp_from, timestamp_to, created_timestamp, evm_address,
    memo, auto_renew_account, obtainer_id, auto_renew_period, deleted, runtime_bytecode
FROM (SELECT * FROM (${successful_keys}) WHERE target = 'contracts')
ASOF JOIN hbar_contracts ON request_key = contract_id AND consensus_timestamp >= timestamp_from
