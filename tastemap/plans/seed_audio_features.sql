-- One audio-feature row per track id from current lookups.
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
el AS (
  SELECT fetched_at, response_id, pos, json_extract_string(body, '$.audio_features[' || pos || '].id') AS id,
         CAST(json_extract(body, '$.audio_features[' || pos || '].key') AS BIGINT) AS key,
         CAST(json_extract(body, '$.audio_features[' || pos || '].mode') AS BIGINT) AS mode,
         CAST(json_extract(body, '$.audio_features[' || pos || '].time_signature') AS BIGINT) AS time_signature,
         CAST(json_extract(body, '$.audio_features[' || pos || '].tempo') AS DOUBLE) AS tempo,
         CAST(json_extract(body, '$.audio_features[' || pos || '].acousticness') AS DOUBLE) AS acousticness,
         CAST(json_extract(body, '$.audio_features[' || pos || '].danceability') AS DOUBLE) AS danceability,
         CAST(json_extract(body, '$.audio_features[' || pos || '].energy') AS DOUBLE) AS energy,
         CAST(json_extract(body, '$.audio_features[' || pos || '].instrumentalness') AS DOUBLE) AS instrumentalness,
         CAST(json_extract(body, '$.audio_features[' || pos || '].liveness') AS DOUBLE) AS liveness,
         CAST(json_extract(body, '$.audio_features[' || pos || '].loudness') AS DOUBLE) AS loudness,
         CAST(json_extract(body, '$.audio_features[' || pos || '].speechiness') AS DOUBLE) AS speechiness,
         CAST(json_extract(body, '$.audio_features[' || pos || '].valence') AS DOUBLE) AS valence
  FROM (SELECT *, unnest(range(coalesce(CAST(json_array_length(body, '$.audio_features') AS BIGINT), 0))) AS pos FROM cur WHERE kind = 'audio-features')
  WHERE json_type(body, '$.audio_features[' || pos || ']') = 'OBJECT'
    AND json_extract_string(body, '$.audio_features[' || pos || '].id') IS NOT NULL
),
best AS (
  SELECT * FROM (SELECT *, row_number() OVER (PARTITION BY id ORDER BY fetched_at DESC, response_id DESC, pos) AS rn FROM el) WHERE rn = 1
)
SELECT id, key, mode, time_signature, tempo, acousticness, danceability, energy, instrumentalness, liveness, loudness, speechiness, valence FROM best
