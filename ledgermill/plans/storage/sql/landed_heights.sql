-- Each landed block and ledger once.
SELECT
    'hedera' AS network, 0 AS origin, 3600 AS range_size, range_start, number AS height, hash,
    previous_hash,
    make_timestamp(replace(timestamp_from, '.', '')::BIGINT // 1000) AS opened_at,
    make_timestamp(replace(timestamp_to, '.', '')::BIGINT // 1000) AS closed_at
FROM (${hedera_blocks})
UNION ALL
SELECT 'stellar', 2, 720, range_start, sequence, hash, prev_hash, closed_at, closed_at
FROM (${stellar_ledgers})
