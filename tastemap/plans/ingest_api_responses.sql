-- Current valid response of every request, with its fetch count.
WITH r AS (SELECT DISTINCT ON (response_id) * FROM api_responses ORDER BY response_id, landed_at),
k AS (
  SELECT *, CASE WHEN regexp_matches(endpoint, '^users/[^/]+/playlists$') THEN 'listing'
                 WHEN regexp_matches(endpoint, '^playlists/[^/]+/tracks$') THEN 'page'
                 WHEN endpoint = 'tracks' THEN 'tracks'
                 WHEN endpoint = 'audio-features' THEN 'audio-features' END AS kind
  FROM r
),
k2 AS (
  SELECT *,
         CASE WHEN kind IN ('listing', 'page') THEN coalesce(TRY_CAST(params['offset'] AS BIGINT), 0) END AS "offset",
         CASE WHEN kind IN ('tracks', 'audio-features') THEN params['ids'] END AS ids,
         CASE WHEN status = 200 AND body IS NOT NULL AND kind IS NOT NULL AND json_valid(body)
              THEN coalesce(json_type(body) = 'OBJECT'
                            AND json_type(body, CASE kind WHEN 'tracks' THEN '$.tracks' WHEN 'audio-features' THEN '$.audio_features'
                                                          ELSE '$.items' END) = 'ARRAY', false)
              ELSE false END AS valid,
         regexp_extract(endpoint, '^(?:users|playlists)/([^/]+)/', 1) AS path_id
  FROM k
),
req AS (
  SELECT endpoint, "offset", ids, count(DISTINCT response_id) AS n_fetches FROM k2 GROUP BY ALL
),
cur AS (
  SELECT c.*, req.n_fetches FROM (
    SELECT *, row_number() OVER (PARTITION BY endpoint, "offset", ids ORDER BY fetched_at DESC, response_id DESC) AS rn
    FROM k2 WHERE valid) c
  JOIN req ON c.endpoint = req.endpoint AND c."offset" IS NOT DISTINCT FROM req."offset" AND c.ids IS NOT DISTINCT FROM req.ids
  WHERE rn = 1
)
SELECT endpoint, "offset", ids, response_id, user_id, fetched_at, n_fetches FROM cur
