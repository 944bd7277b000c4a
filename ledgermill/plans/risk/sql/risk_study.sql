WITH counts AS (
    SELECT
        'all' AS category,
        'all' AS chain,
        ifnull(sum(COLUMNS(* EXCLUDE (category, chain))), 0)::BIGINT
    FROM (${risk_state_counts})
)
SELECT
    projects, total_incidents, never_hacked, hacked_once, hacked_multiple, log10_p_value,
    significant, odds_ratio_haldane,
    if(hacked > 0, q / (hacked / projects), NULL) AS relative_risk,
    if(hacked_once > 0, q / p, NULL) AS transition_ratio,
    if(hacked > 0, p_multiple, NULL) AS share_multiple
FROM counts
JOIN (${risk_exact_test_of_counts}) USING (category, chain)
JOIN (${risk_chain_of_counts}) USING (category, chain)
WHERE steps = 1000
