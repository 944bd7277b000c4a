-- Within a run of equal versions, the two row numbers keep the same distance.
WITH
    numbered AS (
        SELECT
            *,
            row_number() OVER (PARTITION BY token_id ORDER BY modified_timestamp)
            - row_number() OVER (
                PARTITION BY
                    token_id, name, memo, total_supply, pause_status, treasury_account_id, deleted
                ORDER BY modified_timestamp
            ) AS run
        FROM (SELECT DISTINCT * FROM hbar_tokens)
    ),
    runs AS (
        SELECT
            token_id, run, name, memo, total_supply, pause_status, treasury_account_id, deleted,
            min(modified_timestamp) AS valid_from,
            count(*) AS versions
        FROM numbered
        GROUP BY ALL
    )
SELECT
    token_id, valid_from, lead(valid_from) OVER history AS valid_to, versions, name, memo,
    total_supply, total_supply - lag(total_supply) OVER history AS supply_change, pause_status,
    treasury_account_id, deleted
FROM runs
WINDOW history AS (PARTITION BY token_id ORDER BY valid_from)
