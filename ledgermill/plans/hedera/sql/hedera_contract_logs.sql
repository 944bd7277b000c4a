SELECT
    "timestamp" AS consensus_timestamp,
    place::INTEGER AS position,
    called_contract_id,
    entry.index AS log_index,
    entry.contract_id AS contract_id,
    entry.topics[1] AS first_topic,
    entry.topics AS topics,
    entry.data AS data
FROM (
    SELECT
        "timestamp",
        contract_id AS called_contract_id,
        unnest(logs) AS entry,
        generate_subscripts(logs, 1) AS place
    FROM (SELECT DISTINCT * FROM hbar_results)
)
