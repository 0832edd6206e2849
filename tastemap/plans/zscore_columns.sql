-- Catalog features standardised with their mean and sample deviation.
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
, st AS (SELECT avg(CAST(popularity AS DOUBLE)) AS m_popularity, stddev_samp(CAST(popularity AS DOUBLE)) AS s_popularity, avg(CAST(key AS DOUBLE)) AS m_key, stddev_samp(CAST(key AS DOUBLE)) AS s_key, avg(CAST(mode AS DOUBLE)) AS m_mode, stddev_samp(CAST(mode AS DOUBLE)) AS s_mode, avg(CAST(time_signature AS DOUBLE)) AS m_time_signature, stddev_samp(CAST(time_signature AS DOUBLE)) AS s_time_signature, avg(CAST(tempo AS DOUBLE)) AS m_tempo, stddev_samp(CAST(tempo AS DOUBLE)) AS s_tempo, avg(CAST(acousticness AS DOUBLE)) AS m_acousticness, stddev_samp(CAST(acousticness AS DOUBLE)) AS s_acousticness, avg(CAST(danceability AS DOUBLE)) AS m_danceability, stddev_samp(CAST(danceability AS DOUBLE)) AS s_danceability, avg(CAST(energy AS DOUBLE)) AS m_energy, stddev_samp(CAST(energy AS DOUBLE)) AS s_energy, avg(CAST(instrumentalness AS DOUBLE)) AS m_instrumentalness, stddev_samp(CAST(instrumentalness AS DOUBLE)) AS s_instrumentalness, avg(CAST(liveness AS DOUBLE)) AS m_liveness, stddev_samp(CAST(liveness AS DOUBLE)) AS s_liveness, avg(CAST(loudness AS DOUBLE)) AS m_loudness, stddev_samp(CAST(loudness AS DOUBLE)) AS s_loudness, avg(CAST(speechiness AS DOUBLE)) AS m_speechiness, stddev_samp(CAST(speechiness AS DOUBLE)) AS s_speechiness, avg(CAST(valence AS DOUBLE)) AS m_valence, stddev_samp(CAST(valence AS DOUBLE)) AS s_valence FROM catalog)
SELECT id, CASE WHEN popularity IS NULL THEN NULL WHEN s_popularity IS NULL OR s_popularity = 0 THEN 0.0 ELSE (CAST(popularity AS DOUBLE) - m_popularity) / s_popularity END AS popularity, CASE WHEN key IS NULL THEN NULL WHEN s_key IS NULL OR s_key = 0 THEN 0.0 ELSE (CAST(key AS DOUBLE) - m_key) / s_key END AS key, CASE WHEN mode IS NULL THEN NULL WHEN s_mode IS NULL OR s_mode = 0 THEN 0.0 ELSE (CAST(mode AS DOUBLE) - m_mode) / s_mode END AS mode, CASE WHEN time_signature IS NULL THEN NULL WHEN s_time_signature IS NULL OR s_time_signature = 0 THEN 0.0 ELSE (CAST(time_signature AS DOUBLE) - m_time_signature) / s_time_signature END AS time_signature, CASE WHEN tempo IS NULL THEN NULL WHEN s_tempo IS NULL OR s_tempo = 0 THEN 0.0 ELSE (CAST(tempo AS DOUBLE) - m_tempo) / s_tempo END AS tempo, CASE WHEN acousticness IS NULL THEN NULL WHEN s_acousticness IS NULL OR s_acousticness = 0 THEN 0.0 ELSE (CAST(acousticness AS DOUBLE) - m_acousticness) / s_acousticness END AS acousticness, CASE WHEN danceability IS NULL THEN NULL WHEN s_danceability IS NULL OR s_danceability = 0 THEN 0.0 ELSE (CAST(danceability AS DOUBLE) - m_danceability) / s_danceability END AS danceability, CASE WHEN energy IS NULL THEN NULL WHEN s_energy IS NULL OR s_energy = 0 THEN 0.0 ELSE (CAST(energy AS DOUBLE) - m_energy) / s_energy END AS energy, CASE WHEN instrumentalness IS NULL THEN NULL WHEN s_instrumentalness IS NULL OR s_instrumentalness = 0 THEN 0.0 ELSE (CAST(instrumentalness AS DOUBLE) - m_instrumentalness) / s_instrumentalness END AS instrumentalness, CASE WHEN liveness IS NULL THEN NULL WHEN s_liveness IS NULL OR s_liveness = 0 THEN 0.0 ELSE (CAST(liveness AS DOUBLE) - m_liveness) / s_liveness END AS liveness, CASE WHEN loudness IS NULL THEN NULL WHEN s_loudness IS NULL OR s_loudness = 0 THEN 0.0 ELSE (CAST(loudness AS DOUBLE) - m_loudness) / s_loudness END AS loudness, CASE WHEN speechiness IS NULL THEN NULL WHEN s_speechiness IS NULL OR s_speechiness = 0 THEN 0.0 ELSE (CAST(speechiness AS DOUBLE) - m_speechiness) / s_speechiness END AS speechiness, CASE WHEN valence IS NULL THEN NULL WHEN s_valence IS NULL OR s_valence = 0 THEN 0.0 ELSE (CAST(valence AS DOUBLE) - m_valence) / s_valence END AS valence
FROM catalog, st
