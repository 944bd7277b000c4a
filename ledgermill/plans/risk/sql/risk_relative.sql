SELECT
    category,
    chain,
    hacked_multiple / nullif(hacked, 0) AS p_again,
    hacked / projects AS p_first,
    p_again / nullif(p_first, 0) AS relative_risk,
    100 * p_again AS repeat_percent,
    hacked_once / projects AS p_never_to_once,
    p_again / nullif(p_never_to_once, 0) AS transition_ratio,
    hacked_multiple::HUGEINT * projects > hacked_once::HUGEINT * nullif(hacked, 0)
        AS repeat_more_likely
FROM (${risk_state_counts})
