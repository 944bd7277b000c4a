WITH routes (target, name_pattern) AS (
    VALUES
    ('messages', 'CONSENSUSSUBMITMESSAGE'),
    ('tokens', 'TOKEN(BURN|CREATION|DELETION|FEESCHEDULEUPDATE|MINT|PAUSE|UNPAUSE|UPDATE|WIPE)'),
    ('contracts', 'CONTRACT(CREATE|UPDATE|DELETE)INSTANCE'),
    ('contract_states', 'CONTRACT(CREATE|UPDATE|DELETE)INSTANCE|CONTRACTCALL'),
    ('contract_results', 'CONTRACTCREATEINSTANCE|CONTRACTCALL|ETHEREUMTRANSACTION'),
    ('contract_actions', 'CONTRACTCREATEINSTANCE|CONTRACTCALL|ETHEREUMTRANSACTION'),
    ('state_proofs', '(?s).*')
)
SELECT DISTINCT
    target,
    consensus_timestamp,
    CASE
        WHEN target = 'messages' THEN consensus_timestamp
        WHEN target IN ('contract_actions', 'state_proofs') THEN transaction_id
        ELSE entity_id
    END AS request_key
FROM hbar_transactions JOIN routes ON regexp_full_match(name, name_pattern)
WHERE result = 'SUCCESS' AND request_key IS NOT NULL
