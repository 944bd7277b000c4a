SELECT
    valid_from,
    place::INTEGER AS position,
    change.contract_id AS contract_id,
    change.slot AS slot,
    change.value_written AS value_written,
    lag(change.value_written) OVER history AS previous_value,
    lead(valid_from) OVER history AS valid_to
FROM (
    SELECT
        "timestamp" AS valid_from,
        unnest(state_changes) AS change,
        generate_subscripts(state_changes, 1) AS place
    FROM (SELECT DISTINCT * FROM hbar_results)
)
WHERE change.contract_id || change.slot || change.value_written IS NOT NULL
WINDOW history AS (PARTITION BY change.contract_id, change.slot ORDER BY valid_from, place)
