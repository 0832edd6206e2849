-- Mean and sample deviation of each catalog feature.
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
SELECT 'popularity' AS feature, count(popularity) AS n, avg(CAST(popularity AS DOUBLE)) AS mean, stddev_samp(CAST(popularity AS DOUBLE)) AS stddev FROM catalog
UNION ALL
SELECT 'key' AS feature, count(key) AS n, avg(CAST(key AS DOUBLE)) AS mean, stddev_samp(CAST(key AS DOUBLE)) AS stddev FROM catalog
UNION ALL
SELECT 'mode' AS feature, count(mode) AS n, avg(CAST(mode AS DOUBLE)) AS mean, stddev_samp(CAST(mode AS DOUBLE)) AS stddev FROM catalog
UNION ALL
SELECT 'time_signature' AS feature, count(time_signature) AS n, avg(CAST(time_signature AS DOUBLE)) AS mean, stddev_samp(CAST(time_signature AS DOUBLE)) AS stddev FROM catalog
UNION ALL
SELECT 'tempo' AS feature, count(tempo) AS n, avg(CAST(tempo AS DOUBLE)) AS mean, stddev_samp(CAST(tempo AS DOUBLE)) AS stddev FROM catalog
UNION ALL
SELECT 'acousticness' AS feature, count(acousticness) AS n, avg(CAST(acousticness AS DOUBLE)) AS mean, stddev_samp(CAST(acousticness AS DOUBLE)) AS stddev FROM catalog
UNION ALL
SELECT 'danceability' AS feature, count(danceability) AS n, avg(CAST(danceability AS DOUBLE)) AS mean, stddev_samp(CAST(danceability AS DOUBLE)) AS stddev FROM catalog
UNION ALL
SELECT 'energy' AS feature, count(energy) AS n, avg(CAST(energy AS DOUBLE)) AS mean, stddev_samp(CAST(energy AS DOUBLE)) AS stddev FROM catalog
UNION ALL
SELECT 'instrumentalness' AS feature, count(instrumentalness) AS n, avg(CAST(instrumentalness AS DOUBLE)) AS mean, stddev_samp(CAST(instrumentalness AS DOUBLE)) AS stddev FROM catalog
UNION ALL
SELECT 'liveness' AS feature, count(liveness) AS n, avg(CAST(liveness AS DOUBLE)) AS mean, stddev_samp(CAST(liveness AS DOUBLE)) AS stddev FROM catalog
UNION ALL
SELECT 'loudness' AS feature, count(loudness) AS n, avg(CAST(loudness AS DOUBLE)) AS mean, stddev_samp(CAST(loudness AS DOUBLE)) AS stddev FROM catalog
UNION ALL
SELECT 'speechiness' AS feature, count(speechiness) AS n, avg(CAST(speechiness AS DOUBLE)) AS mean, stddev_samp(CAST(speechiness AS DOUBLE)) AS stddev FROM catalog
UNION ALL
SELECT 'valence' AS feature, count(valence) AS n, avg(CAST(valence AS DOUBLE)) AS mean, stddev_samp(CAST(valence AS DOUBLE)) AS stddev FROM catalog
