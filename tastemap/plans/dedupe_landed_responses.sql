-- Each landed response once, with its earliest landing.
SELECT DISTINCT ON (response_id) response_id, user_id, endpoint, params, status, body, fetched_at, landed_at
FROM api_responses ORDER BY response_id, landed_at
