SELECT
    network,
    range_start,
    min(height) AS min_height,
    max(height) AS max_height,
    count(*) AS height_count,
    range_size - count(*) AS missing_heights,
    min(opened_at) AS first_time,
    max(closed_at) AS last_time,
    max(height) = max(max(height)) OVER (PARTITION BY network) AS holds_head
FROM (${landed_heights})
GROUP BY network, range_start, range_size
