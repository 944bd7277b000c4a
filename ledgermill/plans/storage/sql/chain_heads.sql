SELECT
    network,
    max(height) AS head,
    arg_max(closed_at, height) AS closed_at,
    origin - 1 + range_size * (floor((max(height) - origin + 1) / range_size)::BIGINT - 1)
        AS last_due_height
FROM (${landed_heights})
GROUP BY network, origin, range_size
