SELECT * FROM (
    SELECT
        number,
        count AS declared_count,
        (
            SELECT count(DISTINCT consensus_timestamp) FROM hbar_transactions
            WHERE consensus_timestamp BETWEEN timestamp_from AND timestamp_to
        ) AS landed_count,
        gas_used AS declared_gas,
        (
            SELECT ifnull(sum(run.gas_used), 0)::BIGINT
            FROM (SELECT DISTINCT "timestamp", gas_used FROM hbar_results) AS run
            WHERE run."timestamp" BETWEEN timestamp_from AND timestamp_to
        ) AS landed_gas
    FROM (${hedera_blocks})
)
WHERE declared_count <> landed_count OR declared_gas <> landed_gas
