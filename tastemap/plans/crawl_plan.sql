-- The next crawl's requests for opted-in listeners, flagged when a current response exists.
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
totals AS (SELECT path_id AS playlist_id, coalesce(TRY_CAST(json_extract(body, '$.total') AS BIGINT), 0) AS total
           FROM cur WHERE kind = 'page' AND "offset" = 0),
pr AS (SELECT playlist_id, CAST(o AS BIGINT) AS "offset" FROM (SELECT *, unnest(range(0, greatest(total, 1), 100)) AS o FROM totals)),
needed AS (SELECT DISTINCT pl.user_id, pl.playlist_id, coalesce(pr."offset", 0) AS "offset"
           FROM pl LEFT JOIN pr ON pl.playlist_id = pr.playlist_id),
lastq AS (SELECT endpoint, "offset", arg_max(status, (fetched_at, response_id)) AS last_status, bool_or(valid) AS any_valid
          FROM k2 WHERE kind = 'page' GROUP BY endpoint, "offset"),
mp AS (SELECT n.user_id, n.playlist_id, n."offset", l.last_status
       FROM needed n LEFT JOIN lastq l ON l.endpoint = 'playlists/' || n.playlist_id || '/tracks' AND l."offset" = n."offset"
       WHERE NOT coalesce(l.any_valid, false)),
firsts AS (SELECT user_id, id, min(seed_pos) AS first_pos FROM seeds GROUP BY user_id, id),
num AS (SELECT *, row_number() OVER (PARTITION BY user_id ORDER BY first_pos) - 1 AS n FROM firsts),
batches AS (SELECT user_id, n // 50 AS batch, string_agg(id, ',' ORDER BY n) AS ids FROM num GROUP BY user_id, n // 50),
opted AS (SELECT user_id FROM listeners WHERE weekly_opt_in),
plan AS (
  SELECT user_id, 'listing' AS kind, 'users/' || user_id || '/playlists' AS endpoint, CAST(0 AS BIGINT) AS "offset",
         CAST(NULL AS VARCHAR) AS ids FROM opted
  UNION ALL
  SELECT user_id, 'page', 'playlists/' || playlist_id || '/tracks', "offset", NULL FROM needed
  WHERE user_id IN (SELECT user_id FROM opted)
  UNION ALL
  SELECT b.user_id, e.kind, e.kind, NULL, b.ids FROM batches b CROSS JOIN (VALUES ('tracks'), ('audio-features')) e(kind)
  WHERE b.user_id IN (SELECT user_id FROM opted)
),
dplan AS (SELECT DISTINCT * FROM plan)
SELECT p.user_id, p.kind, p.endpoint, p."offset", p.ids,
       EXISTS (SELECT 1 FROM cur c WHERE c.endpoint = p.endpoint AND c."offset" IS NOT DISTINCT FROM p."offset"
               AND c.ids IS NOT DISTINCT FROM p.ids) AS fresh
FROM dplan p
