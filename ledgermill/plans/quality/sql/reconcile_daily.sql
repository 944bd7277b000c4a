WITH entries (date, metric, own, declared) AS (
    SELECT date, unnest(['total', if(successful, 'successful', 'unsuccessful')]), 1, 0
    FROM (${stellar_distinct_transactions})
    UNION ALL
    SELECT date, unnest(['successful', 'unsuccessful']), 0, 0
    FROM (${stellar_distinct_transactions})
    UNION ALL
    SELECT closed_at::DATE, unnest(['total', 'successful']), 0, successful_transaction_count
    FROM (${stellar_ledgers})
    UNION ALL
    SELECT closed_at::DATE, unnest(['total', 'unsuccessful']), 0, failed_transaction_count
    FROM (${stellar_ledgers})
)
SELECT
    date,
    metric,
    sum(own)::BIGINT AS ours,
    ifnull(sum(declared), 0)::BIGINT AS theirs,
    ours - theirs AS difference,
    difference / nullif(theirs, 0) AS relative_difference,
    50 * abs(difference) <= theirs AS within_tolerance
FROM entries
GROUP BY date, metric
