WITH parsed AS (${xrp_loaded_rows})
SELECT
    date,
    ifnull(days.created, 0) AS created,
    ifnull(days.closed, 0) AS closed,
    (sum(days.created - days.closed) OVER (ORDER BY date))::BIGINT AS active_contracts
FROM (${calendar_of_parsed}) LEFT JOIN (${xrp_days_of_parsed}) AS days USING (date)
