SELECT
    created_at[1:10]::DATE AS date,
    if(asset_type = 'native', 'native', concat(asset_code, ':', asset_issuer)) AS asset,
    count(*) AS payments,
    count(*) FILTER (type <> 'payment') AS path_payments,
    ifnull(sum(amount::DECIMAL(19, 7)), 0)::DECIMAL(38, 7) AS volume,
    count(DISTINCT from_account) AS senders,
    count(DISTINCT to_account) AS receivers
FROM (SELECT DISTINCT * FROM xlm_operations)
WHERE transaction_successful
    AND type IN ('payment', 'path_payment_strict_receive', 'path_payment_strict_send')
GROUP BY ALL
