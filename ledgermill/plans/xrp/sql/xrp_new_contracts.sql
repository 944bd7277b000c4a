WITH parsed AS (${xrp_loaded_rows})
SELECT date, created AS new_contracts_deployed FROM (${xrp_days_of_parsed}) WHERE any_created
