WITH
    heights AS (${landed_heights}),
    due AS (
        SELECT
            network,
            range_size,
            max(height) AS head,
            unnest(generate_series(origin, max(height) - 2 * range_size + 1, range_size))
                AS range_start
        FROM heights
        GROUP BY network, origin, range_size
    ),
    pending AS (
        SELECT
            *,
            range_start - range_size * row_number() OVER (PARTITION BY network ORDER BY range_start)
                AS span
        FROM due ANTI JOIN heights USING (network, range_start)
    )
SELECT
    network,
    min(range_start) AS first_height,
    max(range_start + range_size - 1) AS last_height,
    count(*) AS range_count,
    head
FROM pending
GROUP BY network, head, span
