WITH
    weeks AS (
        SELECT DISTINCT account, date_trunc('week', date)::DATE AS week
        FROM (${xrp_loaded_rows})
        WHERE account IS NOT NULL AND transaction_type <> 'UNLModify'
    ),
    cohorts AS (SELECT account, min(week) AS cohort_week FROM weeks GROUP BY account),
    sizes AS (SELECT cohort_week, count(*) AS cohort_size FROM cohorts GROUP BY cohort_week)
SELECT
    cohort_week,
    ((week - cohort_week) // 7)::INTEGER AS weeks_later,
    count(*) AS active_addresses,
    cohort_size,
    count(*) / cohort_size AS retention
FROM weeks JOIN cohorts USING (account) JOIN sizes USING (cohort_week)
GROUP BY cohort_week, week, cohort_size
