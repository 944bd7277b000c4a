SELECT
    url,
    answer.url IS NOT NULL AS succeeded,
    ifnull(answer.attempt, 5) AS attempts,
    if(answer.url IS NULL, fifth_status, 200) AS status,
    answer.body
FROM (SELECT url, max(status) FILTER (attempt = 5) AS fifth_status FROM api_responses GROUP BY url)
LEFT JOIN (${api_answers}) AS answer USING (url)
