SELECT
    ifnull(category, 'unknown') AS category,
    ifnull(chain, 'unknown') AS chain,
    count(*) AS projects,
    count(*) FILTER (ifnull(times_hacked, 0) < 1) AS never_hacked,
    count(*) FILTER (times_hacked = 1) AS hacked_once,
    count(*) FILTER (times_hacked > 1) AS hacked_multiple,
    count(*) FILTER (times_hacked > 0) AS hacked,
    ifnull(sum(times_hacked), 0)::BIGINT AS total_incidents
FROM hack_history
GROUP BY 1, 2
