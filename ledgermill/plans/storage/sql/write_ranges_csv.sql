SELECT DISTINCT
    paging_token,
    2 + 720 * floor((ledger - 2) / 720)::BIGINT AS range_start,
    ledger, successful, fee_charged, source_account_sequence, memo,
    inner_transaction.hash AS inner_hash,
    preconditions.timebounds.max_time AS max_time,
    preconditions.ledgerbounds.max_ledger AS max_ledger,
    signatures
FROM xlm_transactions
