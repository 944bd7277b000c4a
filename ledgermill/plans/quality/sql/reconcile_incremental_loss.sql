WITH
    rebuilt AS (
        SELECT date, count(hash) AS hashes, sum(fee) AS fees FROM (${xrp_loaded_rows}) GROUP BY date
    ),
    kept AS (
        SELECT date, count(hash) AS hashes, sum(fee) AS fees
        FROM (${xrp_appended_rows})
        GROUP BY date
    )
SELECT
    date,
    rebuilt.hashes AS full_count,
    ifnull(kept.hashes, 0) AS kept_count,
    full_count - kept_count AS lost_count,
    ((ifnull(rebuilt.fees, 0) - ifnull(kept.fees, 0))::DECIMAL(30, 0) * 0.000001)::DECIMAL(38, 6)
        AS lost_fees,
    lost_count / nullif(full_count, 0) AS lost_share,
    50 * lost_count <= full_count AS within_tolerance
FROM rebuilt LEFT JOIN kept USING (date)
