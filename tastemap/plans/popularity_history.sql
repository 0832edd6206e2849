-- Periods in which a track's popularity stayed the same, over catalog versions and all valid tracks responses.
WITH r AS (
  SELECT DISTINCT ON (response_id) * FROM api_responses
  WHERE endpoint = 'tracks' AND status = 200 AND body IS NOT NULL AND json_valid(body) ORDER BY response_id, landed_at
),
el AS (
  SELECT fetched_at, response_id, pos, json_extract_string(body, '$.tracks[' || pos || '].id') AS id,
         CAST(json_extract(body, '$.tracks[' || pos || '].popularity') AS BIGINT) AS popularity
  FROM (SELECT *, unnest(range(coalesce(CAST(json_array_length(body, '$.tracks') AS BIGINT), 0))) AS pos FROM r
        WHERE json_type(body) = 'OBJECT' AND json_type(body, '$.tracks') = 'ARRAY')
),
seen AS (
  SELECT id, updated_at AS seen_at, 0 AS source, 0 AS response_id, 0 AS pos, popularity FROM tracks
  UNION ALL SELECT id, fetched_at, 1, response_id, pos, popularity FROM el
),
moments AS (
  SELECT DISTINCT ON (id, seen_at) id, seen_at, popularity FROM seen WHERE id IS NOT NULL AND popularity IS NOT NULL
  ORDER BY id, seen_at, source, response_id DESC, pos
),
marked AS (
  SELECT *, CASE WHEN popularity IS DISTINCT FROM lag(popularity) OVER (PARTITION BY id ORDER BY seen_at) THEN 1 ELSE 0 END AS starts FROM moments
),
numbered AS (SELECT *, sum(starts) OVER (PARTITION BY id ORDER BY seen_at) AS period FROM marked),
periods AS (
  SELECT id, min(seen_at) AS valid_from, any_value(popularity) AS popularity, count(*) AS observations FROM numbered GROUP BY id, period
)
SELECT id, valid_from, lead(valid_from) OVER (PARTITION BY id ORDER BY valid_from) AS valid_to, popularity, observations FROM periods
