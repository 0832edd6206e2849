-- Distinct seed tracks of each listener that are in the catalog.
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
),
pl AS (
  SELECT path_id AS user_id, CAST(pos AS INTEGER) AS playlist_pos,
         json_extract_string(body, '$.items[' || pos || '].id') AS playlist_id
  FROM (SELECT *, unnest(range(least(coalesce(CAST(json_array_length(body, '$.items') AS BIGINT), 0), 50))) AS pos
        FROM cur WHERE kind = 'listing' AND "offset" = 0)
  WHERE json_extract_string(body, '$.items[' || pos || '].id') IS NOT NULL
),
pt AS (
  SELECT path_id AS playlist_id, "offset" + pos AS track_pos,
         json_extract_string(body, '$.items[' || pos || '].track.id') AS track_id
  FROM (SELECT *, unnest(range(coalesce(CAST(json_array_length(body, '$.items') AS BIGINT), 0))) AS pos FROM cur WHERE kind = 'page')
  WHERE coalesce(json_extract_string(body, '$.items[' || pos || '].track.id'), '') <> ''
),
seeds AS (
  SELECT pl.user_id, CAST(row_number() OVER (PARTITION BY pl.user_id ORDER BY pl.playlist_pos, pt.track_pos) - 1 AS INTEGER) AS seed_pos,
         pt.track_id AS id, pl.playlist_id
  FROM pl JOIN pt ON pl.playlist_id = pt.playlist_id
),
tr AS (SELECT * FROM (SELECT *, row_number() OVER (PARTITION BY id ORDER BY updated_at DESC) AS rn FROM tracks) WHERE rn = 1),
catalog AS (SELECT DISTINCT tr.id FROM tr JOIN audio_features af ON tr.id = af.id)
SELECT user_id, id, count(*) AS n_entries FROM seeds WHERE id IN (SELECT id FROM catalog) GROUP BY user_id, id
