SELECT date, count(*) AS new_addresses FROM (${xrp_first_seen}) GROUP BY date
