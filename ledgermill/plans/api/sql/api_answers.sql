-- The lowest good attempt of each URL.
SELECT url, min(kind) AS kind, min(good.attempt) AS attempt, arg_min(body, good.attempt) AS body
FROM (${api_good_attempts}) AS good
GROUP BY url
