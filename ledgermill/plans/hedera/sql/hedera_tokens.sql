SELECT
    consensus_timestamp, token_id, modified_timestamp, name, symbol, type, memo, pause_status,
    treasury_account_id, decimals, total_supply, max_supply, deleted, admin_key
FROM (SELECT * FROM (${successful_keys}) WHERE target = 'tokens')
ASOF JOIN hbar_tokens ON request_key = token_id AND consensus_timestamp >= modified_timestamp
