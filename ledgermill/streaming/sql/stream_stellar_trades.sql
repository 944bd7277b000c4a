SELECT
    paging_token, range_start, ledger, token, token_order, ledger_close_time, trade_type,
    base_amount, counter_amount
FROM (${stellar_fetched_trades})
WHERE fetched_for = 2 + 720 * floor((ledger - 2) / 720)::BIGINT
