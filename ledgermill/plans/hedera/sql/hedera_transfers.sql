WITH
    tx AS (${hedera_distinct_transactions}),
    legs AS (
        SELECT
            consensus_timestamp, 'hbar' AS kind, generate_subscripts(transfers, 1) AS place,
            unnest(transfers, recursive := true)
        FROM tx
        UNION ALL BY NAME
        SELECT
            consensus_timestamp, 'token' AS kind, generate_subscripts(token_transfers, 1) AS place,
            unnest(token_transfers, recursive := true)
        FROM tx
        UNION ALL BY NAME
        SELECT
            consensus_timestamp, 'staking_reward' AS kind,
            generate_subscripts(staking_reward_transfers, 1) AS place,
            unnest(staking_reward_transfers, recursive := true)
        FROM tx
    )
SELECT
    consensus_timestamp, kind, place::INTEGER AS position, transaction_id, result, account,
    token_id, amount, is_approval
FROM legs JOIN tx USING (consensus_timestamp)
