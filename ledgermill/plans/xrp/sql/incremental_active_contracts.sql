-- Follows the last stored date from run to run; the balance covers the paired days up to it.
WITH RECURSIVE
    parsed AS (${xrp_appended_rows}),
    paired AS (SELECT * FROM (${xrp_days_of_parsed}) WHERE any_created AND any_closed),
    runs AS (
        SELECT load_no, row_number() OVER (ORDER BY load_no) AS run
        FROM (SELECT DISTINCT load_no FROM xrp_transactions)
    ),
    visible AS (
        SELECT run, list(date) AS dates
        FROM runs LEFT JOIN paired ON paired.load_no <= runs.load_no
        GROUP BY run
    ),
    progress (run, last_date) AS (
        SELECT 0::BIGINT, NULL::DATE
        UNION ALL
        SELECT
            visible.run,
            CASE
                WHEN last_date IS NULL THEN list_max(dates)
                WHEN list_contains(dates, last_date + 1) THEN last_date + 1
                ELSE last_date
            END
        FROM progress JOIN visible ON visible.run = progress.run + 1
    )
SELECT date, (sum(created - closed) OVER (ORDER BY date))::BIGINT AS active_contracts
FROM paired
WHERE date <= (SELECT max(last_date) FROM progress)
