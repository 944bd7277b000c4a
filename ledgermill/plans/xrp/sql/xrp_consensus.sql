WITH parsed AS (${xrp_loaded_rows})
SELECT
    date,
    'XRP' AS network,
    'xrp' AS slug,
    NULL::BIGINT AS total_validators,
    NULL::BIGINT AS total_block_producers,
    NULL::DECIMAL(38, 6) AS total_stake,
    NULL::VARCHAR AS stake_token,
    NULL::BIGINT AS estimated_nakamoto_coefficient
FROM (${calendar_of_parsed})
