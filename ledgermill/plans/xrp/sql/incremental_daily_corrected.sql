WITH parsed AS (${xrp_loaded_rows})
${xrp_daily_metrics_of_parsed}
