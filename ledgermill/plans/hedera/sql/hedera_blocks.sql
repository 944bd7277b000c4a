SELECT DISTINCT
    number,
    3600 * floor(number / 3600)::BIGINT AS range_start,
    "timestamp"."from" AS timestamp_from,
    "timestamp"."to" AS timestamp_to,
    count, gas_used, size, hash, previous_hash, hapi_version, logs_bloom, name
FROM hbar_blocks
