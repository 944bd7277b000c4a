-- Per day of the relation "parsed": its counts, and whether any row stands behind each of them.
SELECT
    date,
    max(load_no) AS load_no,
    count(hash) AS total,
    count(hash) FILTER (won) AS successful,
    count(hash) FILTER (won AND opens) AS created,
    count(hash) FILTER (won AND closes) AS closed,
    count(DISTINCT account) FILTER (spends) AS active,
    (coalesce(sum(fee), 0)::DECIMAL(30, 0) * 0.000001)::DECIMAL(38, 6) AS fees,
    count(*) FILTER (won) > 0 AS any_successful,
    count(*) FILTER (won AND opens) > 0 AS any_created,
    count(*) FILTER (won AND closes) > 0 AS any_closed,
    count(*) FILTER (spends) > 0 AS any_active
FROM (
    SELECT
        *,
        transaction_result = 'tesSUCCESS' AS won,
        transaction_type = 'EscrowCreate' AS opens,
        transaction_type IN ('EscrowCancel', 'EscrowFinish') AS closes,
        transaction_type <> 'UNLModify' AS spends
    FROM parsed
)
GROUP BY date
