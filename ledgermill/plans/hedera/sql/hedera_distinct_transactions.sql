-- Each landed Hedera transaction once, with its UTC date and its payer.
SELECT DISTINCT
    *,
    DATE '1970-01-01' + (consensus_timestamp[1:10]::BIGINT // 86400)::INTEGER AS date,
    regexp_extract(transaction_id, '^[^-@]*') AS payer
FROM hbar_transactions
