-- The raw XRP rows that have a readable close time, parsed, with the load that delivered them.
SELECT * FROM (
    SELECT
        CASE WHEN regexp_full_match(
            close_time_human, '\d{4}-[A-Z][a-z]{2}-\d\d \d\d:\d\d:\d\d(\.\d{1,9})? UTC'
        ) THEN try_strptime(close_time_human[1:20], '%Y-%b-%d %H:%M:%S')::DATE END AS date,
        hash,
        account,
        CASE WHEN json_valid(meta_data) THEN meta_data ->> 'TransactionResult' END
            AS transaction_result,
        transaction_type,
        fee,
        load_no
    FROM xrp_transactions
)
WHERE date IS NOT NULL
