SELECT
    2 + 720 * floor((paging_token::BIGINT // 4294967296 - 2) / 720)::BIGINT AS range_start,
    count(*) AS rows_before,
    count(DISTINCT paging_token) AS rows_after,
    rows_after < rows_before AS replaced,
    min(paging_token::BIGINT) AS first_token,
    max(paging_token::BIGINT) AS last_token
FROM xlm_operations
GROUP BY range_start
