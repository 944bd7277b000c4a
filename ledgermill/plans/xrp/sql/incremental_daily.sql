WITH parsed AS (${xrp_appended_rows})
${xrp_daily_metrics_of_parsed}
