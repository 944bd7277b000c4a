-- The pages that each "start_url" of the relation "starts" leads to, one link at a time.
WITH RECURSIVE
    answered AS (
        SELECT
            url,
            body ->> if(kind = 'actions', '$.links.next', '$._links.next.href') AS next_url,
            body -> if(kind = 'actions', '$.actions', '$._embedded.records') AS listed,
            if(json_type(listed) = 'ARRAY', json_extract(listed, '$[*]'), NULL) AS records,
            true AS has_answer
        FROM (${api_answers})
        WHERE kind IN ('actions', 'effects')
    ),
    walk (start_url, page_no, url, seen) AS (
        SELECT DISTINCT start_url, 1, start_url, [start_url] FROM starts
        UNION ALL
        SELECT start_url, page_no + 1, next_url, list_append(seen, next_url)
        FROM walk JOIN answered USING (url)
        WHERE NOT list_contains(seen, next_url)
    )
SELECT *, bool_and(has_answer IS NOT NULL) OVER (PARTITION BY start_url) AS complete
FROM walk LEFT JOIN answered USING (url)
