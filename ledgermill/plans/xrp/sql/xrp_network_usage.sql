WITH parsed AS (${xrp_loaded_rows}), balance AS (${xrp_active_contracts})
${xrp_legacy_usage_of_parsed}
