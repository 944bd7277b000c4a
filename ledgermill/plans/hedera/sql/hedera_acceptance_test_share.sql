SELECT
    date,
    name,
    count(*) AS transactions,
    count(*) FILTER (is_test) AS test_transactions,
    test_transactions / transactions AS test_share,
    ifnull(sum(charged_tx_fee) FILTER (is_test), 0)::DECIMAL(38, 0) AS test_fees
FROM (
    SELECT
        *,
        CASE WHEN regexp_full_match(
            memo_base64, '([A-Za-z0-9+/]{4})*([A-Za-z0-9+/]{2}==|[A-Za-z0-9+/]{3}=)?'
        ) THEN regexp_matches(hex(from_base64(memo_base64)), '^(..)*' || hex('acceptance test'))
        END AS is_test
    FROM (${hedera_distinct_transactions})
)
GROUP BY date, name
