-- Each count is labelled "<test> <column>".
WITH
    blocks AS (
        SELECT
            count(*) AS rows_checked,
            count(*) - count(count) AS "not_null count",
            count(*) - count(number) AS "not_null number",
            count(*) - count("timestamp"."from") AS "not_null timestamp.from",
            count(*) - count("timestamp"."to") AS "not_null timestamp.to",
            count(*) FILTER (number < 0) AS "not_negative number"
        FROM hbar_blocks
    ),
    transactions AS (
        SELECT
            count(*) AS rows_checked,
            count(*) - count(name) AS "not_null name",
            count(*) - count(node) AS "not_null node",
            count(*) - count(result) AS "not_null result",
            count(*) - count(scheduled) AS "not_null scheduled",
            count(*) - count(transaction_hash) AS "not_null transaction_hash",
            count(*) - count(transaction_id) AS "not_null transaction_id",
            count(*) - count(valid_start_timestamp) AS "not_null valid_start_timestamp",
            count(*) FILTER (
                consensus_timestamp NOT SIMILAR TO '\d+(\.\d+)?'
                OR try_cast(consensus_timestamp AS DOUBLE) = 0
            ) AS "positive consensus_timestamp",
            count(*) FILTER (
                valid_start_timestamp NOT SIMILAR TO '\d+(\.\d+)?'
                OR try_cast(valid_start_timestamp AS DOUBLE) = 0
            ) AS "positive valid_start_timestamp",
            count(*) FILTER (valid_duration_seconds <= 0) AS "positive valid_duration_seconds",
            count(*) FILTER (len(split(transaction_id, '-')) < 3) AS "two_dashes transaction_id"
        FROM hbar_transactions
    ),
    counts AS (
        SELECT 'hbar_blocks' AS table_name, *
        FROM (UNPIVOT blocks ON COLUMNS(* EXCLUDE (rows_checked)))
        UNION ALL
        SELECT 'hbar_transactions', *
        FROM (UNPIVOT transactions ON COLUMNS(* EXCLUDE (rows_checked)))
    )
SELECT
    table_name,
    split_part(name, ' ', 2) AS column_name,
    split_part(name, ' ', 1) AS test,
    value AS violations,
    rows_checked,
    value = 0 AS passed
FROM counts
