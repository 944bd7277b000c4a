-- Every transaction of every network, with its fee in base units and the value of one such unit.
SELECT
    'XRP' AS network,
    date,
    if(transaction_type <> 'UNLModify', account, NULL) AS payer,
    hash IS NOT NULL AS counted,
    transaction_result = 'tesSUCCESS' AS successful,
    fee,
    0.00000100 AS unit
FROM (${xrp_loaded_rows})
UNION ALL
SELECT 'Hedera', date, payer, true, result = 'SUCCESS', charged_tx_fee, 0.00000001
FROM (${hedera_distinct_transactions})
UNION ALL
SELECT 'Stellar', date, payer, true, successful, fee_charged, 0.00000010
FROM (${stellar_distinct_transactions})
