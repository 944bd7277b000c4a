SELECT
    sequence,
    range_start,
    lag(sequence) OVER chain AS previous_sequence,
    token,
    lag(token) OVER chain AS previous_token,
    token - previous_token AS stride
FROM (${stellar_ledgers})
WINDOW chain AS (PARTITION BY range_start ORDER BY sequence)
QUALIFY stride <> 4294967296
