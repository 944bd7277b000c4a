WITH counts AS (${risk_state_counts})
SELECT
    category,
    chain,
    steps,
    if(p_never < 1e-200, 0, p_never) AS p_never,
    if(p_once < 1e-200, 0, p_once) AS p_once,
    if(p_multiple < 1e-200, 0, p_multiple) AS p_multiple
FROM (${risk_chain_of_counts})
WHERE steps IN (0, 1, 10, 100, 1000)
