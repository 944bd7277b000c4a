SELECT
    category,
    chain,
    ['never', 'once', 'multiple'][cell // 3 + 1] AS from_state,
    ['never', 'once', 'multiple'][cell % 3 + 1] AS to_state,
    [1 - p, p, 0, 0, 1 - q, q, 0, 0, 1][cell + 1] AS probability
FROM (
    SELECT category, chain, p_never_to_once AS p, p_again AS q, unnest(range(9)) AS cell
    FROM (${risk_relative})
)
