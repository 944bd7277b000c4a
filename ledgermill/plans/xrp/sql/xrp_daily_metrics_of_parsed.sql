-- The stored daily metrics of the relation "parsed".
SELECT
    date,
    load_no,
    total AS total_transactions,
    successful AS successful_transactions,
    created AS new_contracts_deployed,
    active AS active_addresses,
    fees AS transaction_fees
FROM (${xrp_days_of_parsed})
