-- The attempts with status 200 and a complete JSON object.
SELECT * FROM api_responses
WHERE status = 200 AND CASE WHEN json_valid(body) THEN json_type(body) = 'OBJECT' END
