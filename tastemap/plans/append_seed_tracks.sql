-- The enriched catalog followed by the busiest listener's seed rows.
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
md_el AS (
  SELECT fetched_at, response_id, pos, json_extract_string(body, '$.tracks[' || pos || '].id') AS id,
         json_extract_string(body, '$.tracks[' || pos || '].name') AS name,
         CAST(json_extract(body, '$.tracks[' || pos || '].popularity') AS BIGINT) AS popularity,
         CAST(json_extract(body, '$.tracks[' || pos || '].duration_ms') AS BIGINT) AS duration_ms,
         CAST(json_extract(body, '$.tracks[' || pos || '].explicit') AS BOOLEAN) AS explicit
  FROM (SELECT *, unnest(range(coalesce(CAST(json_array_length(body, '$.tracks') AS BIGINT), 0))) AS pos FROM cur WHERE kind = 'tracks')
  WHERE json_type(body, '$.tracks[' || pos || ']') = 'OBJECT'
    AND json_extract_string(body, '$.tracks[' || pos || '].id') IS NOT NULL
),
md AS (
  SELECT * FROM (SELECT *, row_number() OVER (PARTITION BY id ORDER BY fetched_at DESC, response_id DESC, pos) AS rn FROM md_el) WHERE rn = 1
),
af_el AS (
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
af AS (
  SELECT * FROM (SELECT *, row_number() OVER (PARTITION BY id ORDER BY fetched_at DESC, response_id DESC, pos) AS rn FROM af_el) WHERE rn = 1
),
sf AS (
  SELECT s.user_id, s.seed_pos, s.id, md.popularity, af.key, af.mode, af.time_signature, af.tempo, af.acousticness, af.danceability, af.energy, af.instrumentalness, af.liveness, af.loudness, af.speechiness, af.valence,
         md.id IS NOT NULL AS has_metadata, af.id IS NOT NULL AS has_features
  FROM seeds s LEFT JOIN md ON s.id = md.id LEFT JOIN af ON s.id = af.id
),
tr AS (SELECT * FROM (SELECT *, row_number() OVER (PARTITION BY id ORDER BY updated_at DESC) AS rn FROM tracks) WHERE rn = 1),
afc AS (SELECT * FROM (SELECT *, row_number() OVER (PARTITION BY id) AS rn FROM audio_features) WHERE rn = 1),
catalog AS (SELECT tr.id, tr.popularity, afc.key, afc.mode, afc.time_signature, afc.tempo, afc.acousticness, afc.danceability, afc.energy, afc.instrumentalness, afc.liveness, afc.loudness, afc.speechiness, afc.valence FROM tr JOIN afc ON tr.id = afc.id),
enriched AS (SELECT tr.id, tr.popularity, afc.key, afc.mode, afc.time_signature, afc.tempo, afc.acousticness, afc.danceability, afc.energy, afc.instrumentalness, afc.liveness, afc.loudness, afc.speechiness, afc.valence FROM tr LEFT JOIN afc ON tr.id = afc.id),
listener AS (SELECT user_id FROM seeds GROUP BY user_id ORDER BY count(*) DESC, user_id LIMIT 1),
mine AS (SELECT * FROM sf WHERE user_id = (SELECT user_id FROM listener)),
pool AS (
  SELECT id, false AS is_seed, CAST(NULL AS INTEGER) AS seed_pos, popularity, key, mode, time_signature, tempo, acousticness, danceability, energy, instrumentalness, liveness, loudness, speechiness, valence FROM catalog
  WHERE id NOT IN (SELECT id FROM mine)
  UNION ALL
  SELECT id, true, seed_pos, popularity, key, mode, time_signature, tempo, acousticness, danceability, energy, instrumentalness, liveness, loudness, speechiness, valence FROM mine
)
SELECT 'catalog' AS source, id, CAST(NULL AS INTEGER) AS seed_pos, popularity, key, mode, time_signature, tempo, acousticness, danceability, energy, instrumentalness, liveness, loudness, speechiness, valence FROM enriched
UNION ALL
SELECT 'seed', id, seed_pos, popularity, key, mode, time_signature, tempo, acousticness, danceability, energy, instrumentalness, liveness, loudness, speechiness, valence FROM mine
