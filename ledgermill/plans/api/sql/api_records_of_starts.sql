-- The numbered records of the complete scans among the relation "starts".
SELECT
    start_url,
    row_number() OVER (PARTITION BY start_url ORDER BY page_no, place) AS position,
    record
FROM (
    SELECT start_url, page_no, unnest(records) AS record, generate_subscripts(records, 1) AS place
    FROM (${api_visits_of_starts})
    WHERE complete
)
