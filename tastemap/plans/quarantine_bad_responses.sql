-- Unusable responses with the reason, one row per response id.
WITH r AS (SELECT DISTINCT ON (response_id) response_id, endpoint, status, body FROM api_responses),
k AS (
  SELECT *, CASE WHEN regexp_matches(endpoint, '^users/[^/]+/playlists$') THEN 'items'
                 WHEN regexp_matches(endpoint, '^playlists/[^/]+/tracks$') THEN 'items'
                 WHEN endpoint = 'tracks' THEN 'tracks'
                 WHEN endpoint = 'audio-features' THEN 'audio_features' END AS needed
  FROM r
)
SELECT response_id, endpoint, status,
       CASE WHEN status <> 200 THEN 'http_status'
            WHEN body IS NULL OR NOT json_valid(body) OR json_type(body) <> 'OBJECT' THEN 'invalid_json'
            WHEN needed IS NULL OR coalesce(json_type(body, '$.' || needed), 'NULL') <> 'ARRAY' THEN 'wrong_shape' END AS reason
FROM k
WHERE status <> 200 OR body IS NULL OR NOT json_valid(body) OR json_type(body) <> 'OBJECT'
   OR needed IS NULL OR coalesce(json_type(body, '$.' || needed), 'NULL') <> 'ARRAY'
