-- Complete catalog rows divided by each feature's sample deviation.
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
, rows AS (SELECT * FROM catalog WHERE popularity IS NOT NULL AND NOT isnan(CAST(popularity AS DOUBLE)) AND key IS NOT NULL AND NOT isnan(CAST(key AS DOUBLE)) AND mode IS NOT NULL AND NOT isnan(CAST(mode AS DOUBLE)) AND time_signature IS NOT NULL AND NOT isnan(CAST(time_signature AS DOUBLE)) AND tempo IS NOT NULL AND NOT isnan(CAST(tempo AS DOUBLE)) AND acousticness IS NOT NULL AND NOT isnan(CAST(acousticness AS DOUBLE)) AND danceability IS NOT NULL AND NOT isnan(CAST(danceability AS DOUBLE)) AND energy IS NOT NULL AND NOT isnan(CAST(energy AS DOUBLE)) AND instrumentalness IS NOT NULL AND NOT isnan(CAST(instrumentalness AS DOUBLE)) AND liveness IS NOT NULL AND NOT isnan(CAST(liveness AS DOUBLE)) AND loudness IS NOT NULL AND NOT isnan(CAST(loudness AS DOUBLE)) AND speechiness IS NOT NULL AND NOT isnan(CAST(speechiness AS DOUBLE)) AND valence IS NOT NULL AND NOT isnan(CAST(valence AS DOUBLE))), st AS (SELECT stddev_samp(CAST(popularity AS DOUBLE)) AS s_popularity, stddev_samp(CAST(key AS DOUBLE)) AS s_key, stddev_samp(CAST(mode AS DOUBLE)) AS s_mode, stddev_samp(CAST(time_signature AS DOUBLE)) AS s_time_signature, stddev_samp(CAST(tempo AS DOUBLE)) AS s_tempo, stddev_samp(CAST(acousticness AS DOUBLE)) AS s_acousticness, stddev_samp(CAST(danceability AS DOUBLE)) AS s_danceability, stddev_samp(CAST(energy AS DOUBLE)) AS s_energy, stddev_samp(CAST(instrumentalness AS DOUBLE)) AS s_instrumentalness, stddev_samp(CAST(liveness AS DOUBLE)) AS s_liveness, stddev_samp(CAST(loudness AS DOUBLE)) AS s_loudness, stddev_samp(CAST(speechiness AS DOUBLE)) AS s_speechiness, stddev_samp(CAST(valence AS DOUBLE)) AS s_valence FROM rows)
SELECT id, CASE WHEN s_popularity IS NULL OR s_popularity = 0 THEN 0.0 ELSE CAST(popularity AS DOUBLE) / s_popularity END AS popularity, CASE WHEN s_key IS NULL OR s_key = 0 THEN 0.0 ELSE CAST(key AS DOUBLE) / s_key END AS key, CASE WHEN s_mode IS NULL OR s_mode = 0 THEN 0.0 ELSE CAST(mode AS DOUBLE) / s_mode END AS mode, CASE WHEN s_time_signature IS NULL OR s_time_signature = 0 THEN 0.0 ELSE CAST(time_signature AS DOUBLE) / s_time_signature END AS time_signature, CASE WHEN s_tempo IS NULL OR s_tempo = 0 THEN 0.0 ELSE CAST(tempo AS DOUBLE) / s_tempo END AS tempo, CASE WHEN s_acousticness IS NULL OR s_acousticness = 0 THEN 0.0 ELSE CAST(acousticness AS DOUBLE) / s_acousticness END AS acousticness, CASE WHEN s_danceability IS NULL OR s_danceability = 0 THEN 0.0 ELSE CAST(danceability AS DOUBLE) / s_danceability END AS danceability, CASE WHEN s_energy IS NULL OR s_energy = 0 THEN 0.0 ELSE CAST(energy AS DOUBLE) / s_energy END AS energy, CASE WHEN s_instrumentalness IS NULL OR s_instrumentalness = 0 THEN 0.0 ELSE CAST(instrumentalness AS DOUBLE) / s_instrumentalness END AS instrumentalness, CASE WHEN s_liveness IS NULL OR s_liveness = 0 THEN 0.0 ELSE CAST(liveness AS DOUBLE) / s_liveness END AS liveness, CASE WHEN s_loudness IS NULL OR s_loudness = 0 THEN 0.0 ELSE CAST(loudness AS DOUBLE) / s_loudness END AS loudness, CASE WHEN s_speechiness IS NULL OR s_speechiness = 0 THEN 0.0 ELSE CAST(speechiness AS DOUBLE) / s_speechiness END AS speechiness, CASE WHEN s_valence IS NULL OR s_valence = 0 THEN 0.0 ELSE CAST(valence AS DOUBLE) / s_valence END AS valence
FROM rows, st
