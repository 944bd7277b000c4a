-- Each landed Stellar transaction once, with its UTC date and its payer.
SELECT DISTINCT *, created_at[1:10]::DATE AS date, ifnull(fee_account, source_account) AS payer
FROM xlm_transactions
