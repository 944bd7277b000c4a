SELECT
    network,
    height,
    previous_height,
    if(height - previous_height > 1, 'gap', 'hash_mismatch') AS problem,
    height - previous_height - 1 AS missing_heights
FROM (
    SELECT *, lag(height) OVER chain AS previous_height, lag(hash) OVER chain AS hash_below
    FROM (${landed_heights})
    WINDOW chain AS (PARTITION BY network ORDER BY height)
)
WHERE previous_height IS NOT NULL
    AND (height - previous_height > 1 OR (previous_hash = hash_below) IS NOT TRUE)
