-- Null count of every catalog column.
WITH catalog AS (
WITH cur AS (
  SELECT * FROM (SELECT *, row_number() OVER (PARTITION BY id ORDER BY updated_at DESC) AS rn FROM tracks) WHERE rn = 1
), af AS (
  SELECT * FROM (SELECT *, row_number() OVER (PARTITION BY id) AS rn FROM audio_features) WHERE rn = 1
)
SELECT c.id, c.popularity, af.key, af.mode, af.time_signature, af.tempo, af.acousticness, af.danceability,
       af.energy, af.instrumentalness, af.liveness, af.loudness, af.speechiness, af.valence
FROM cur c JOIN af ON c.id = af.id
)
SELECT count(*) AS n_rows, count(*) FILTER (WHERE id IS NULL) AS id_null_count, count(*) FILTER (WHERE popularity IS NULL) AS popularity_null_count, count(*) FILTER (WHERE key IS NULL) AS key_null_count, count(*) FILTER (WHERE mode IS NULL) AS mode_null_count, count(*) FILTER (WHERE time_signature IS NULL) AS time_signature_null_count, count(*) FILTER (WHERE tempo IS NULL) AS tempo_null_count, count(*) FILTER (WHERE acousticness IS NULL) AS acousticness_null_count, count(*) FILTER (WHERE danceability IS NULL) AS danceability_null_count, count(*) FILTER (WHERE energy IS NULL) AS energy_null_count, count(*) FILTER (WHERE instrumentalness IS NULL) AS instrumentalness_null_count, count(*) FILTER (WHERE liveness IS NULL) AS liveness_null_count, count(*) FILTER (WHERE loudness IS NULL) AS loudness_null_count, count(*) FILTER (WHERE speechiness IS NULL) AS speechiness_null_count, count(*) FILTER (WHERE valence IS NULL) AS valence_null_count
FROM catalog
