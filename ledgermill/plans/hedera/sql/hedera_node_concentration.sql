WITH
    nodes AS (
        SELECT date, node, count(*) AS submitted
        FROM (${hedera_distinct_transactions})
        WHERE node IS NOT NULL
        GROUP BY date, node
    ),
    ranked AS (
        SELECT
            *,
            row_number() OVER busiest AS place,
            sum(submitted) OVER busiest AS carried,
            sum(submitted) OVER (PARTITION BY date) AS total
        FROM nodes
        WINDOW busiest AS (PARTITION BY date ORDER BY submitted DESC, node)
    )
SELECT
    date,
    total::BIGINT AS transactions,
    count(*) AS active_nodes,
    min(node) FILTER (place = 1) AS top_node,
    max(submitted) / total AS top_node_share,
    min(place) FILTER (3 * carried > total) AS nakamoto_coefficient
FROM ranked
GROUP BY date, total
