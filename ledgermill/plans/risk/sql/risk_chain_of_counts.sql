-- The Markov chain of each row of the relation "counts", one step at a time.
WITH RECURSIVE states (category, chain, p, q, steps, p_never, p_once, p_multiple) AS (
    SELECT
        category, chain, hacked_once / nullif(projects, 0), hacked_multiple / greatest(hacked, 1),
        0, 1::DOUBLE, 0::DOUBLE, 0::DOUBLE
    FROM counts
    UNION ALL
    SELECT
        category, chain, p, q, steps + 1,
        p_never * (1 - p), p_never * p + p_once * (1 - q), p_multiple + p_once * q
    FROM states
    WHERE steps < 1000
)
SELECT * FROM states
