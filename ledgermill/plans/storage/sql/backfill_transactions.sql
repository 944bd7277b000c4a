SELECT
    2 + 720 * floor((ledger - 2) / 720)::BIGINT AS range_start,
    1 AS run_no,
    count(*) AS row_count,
    min(paging_token::BIGINT) AS first_token,
    max(paging_token::BIGINT) AS last_token,
    ifnull(sum(fee_charged), 0)::DECIMAL(38, 0) AS fee_charged
FROM (${stellar_distinct_transactions})
GROUP BY range_start
