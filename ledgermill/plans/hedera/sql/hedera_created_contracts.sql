SELECT *, contract_id IS NOT NULL AND contract_id <> created_contract_id AS by_factory
FROM (
    SELECT
        "timestamp" AS consensus_timestamp,
        generate_subscripts(created_contract_ids, 1)::INTEGER AS position,
        unnest(created_contract_ids) AS created_contract_id,
        contract_id,
        from_address
    FROM (SELECT DISTINCT * FROM hbar_results)
)
WHERE created_contract_id IS NOT NULL
