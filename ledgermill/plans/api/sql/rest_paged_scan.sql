WITH starts AS (
    SELECT url AS start_url FROM api_responses
    WHERE kind IN ('actions', 'effects') AND url NOT LIKE '%index=%' AND url NOT LIKE '%cursor=%'
)
SELECT
    start_url,
    page_no,
    url,
    len(records)::INTEGER AS record_count,
    CASE
        WHEN has_answer IS NULL THEN 'no_answer'
        WHEN next_url IS NULL THEN 'no_link'
        WHEN list_contains(seen, next_url) THEN 'repeated_link'
    END AS stop_reason
FROM (${api_visits_of_starts})
