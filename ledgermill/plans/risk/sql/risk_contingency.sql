SELECT *, (observed + 0.5)::DECIMAL(20, 1) AS corrected
FROM (
    SELECT
        category,
        chain,
        unnest([true, true, false, false]) AS hacked_before,
        unnest([false, true, false, true]) AS hacked_again,
        unnest([hacked_once, hacked_multiple, never_hacked, 0]) AS observed
    FROM (${risk_state_counts})
)
