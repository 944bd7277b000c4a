WITH parsed AS (${xrp_appended_rows}), balance AS (${incremental_active_contracts})
${xrp_legacy_usage_of_parsed}
