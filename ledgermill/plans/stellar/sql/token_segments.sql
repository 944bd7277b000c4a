WITH
    bounds AS (
        SELECT range_start, min(token)::HUGEINT - 1 AS lo, max(token)::HUGEINT + 4294967295 AS hi
        FROM (${stellar_ledgers})
        GROUP BY range_start
    ),
    segments AS (
        SELECT
            range_start,
            i::INTEGER AS segment,
            (lo + i * (hi - lo) // 10)::BIGINT AS token_after,
            (lo + (i + 1) * (hi - lo) // 10)::BIGINT AS token_through
        FROM (SELECT *, unnest(range(10)) AS i FROM bounds)
    )
SELECT segments.*, count(paging_token) AS trade_count
FROM segments
LEFT JOIN (${stellar_fetched_trades})
    ON fetched_for = segments.range_start AND token > token_after AND token <= token_through
GROUP BY ALL
