WITH RECURSIVE
    births AS (
        SELECT DISTINCT account, funder, paging_token::BIGINT AS token
        FROM xlm_operations
        WHERE type = 'create_account' AND transaction_successful AND account || funder IS NOT NULL
        QUALIFY token = min(token) OVER (PARTITION BY account)
    ),
    trail (account, funder, root_account, token, depth) AS (
        SELECT account, funder, funder, token, 1 FROM births
        UNION ALL
        SELECT trail.account, trail.funder, births.funder, births.token, depth + 1
        FROM trail JOIN births ON births.account = root_account AND births.token < trail.token
    )
SELECT * EXCLUDE (token), count(*) OVER (PARTITION BY root_account) AS family_size
FROM (SELECT * FROM trail QUALIFY depth = max(depth) OVER (PARTITION BY account))
