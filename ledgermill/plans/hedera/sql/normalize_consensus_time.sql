SELECT DISTINCT
    consensus_timestamp,
    try_cast(consensus_timestamp::DECIMAL(28, 9) * 1000000000 AS BIGINT) AS consensus_ns,
    make_timestamp(consensus_ns // 1000) AS consensus_time,
    CASE WHEN regexp_full_match(valid_start_timestamp, '\d{1,10}(\.\d{1,9})?')
        THEN try_cast(try_cast(valid_start_timestamp AS DECIMAL(28, 9)) * 1000000000 AS BIGINT)
    END AS valid_start_ns,
    printf('%d.%09d', valid_start_ns // 1000000000, valid_start_ns % 1000000000)
        AS valid_start_text,
    consensus_ns - valid_start_ns AS delay_ns,
    delay_ns > valid_duration_seconds::HUGEINT * 1000000000 AS expired
FROM hbar_transactions
