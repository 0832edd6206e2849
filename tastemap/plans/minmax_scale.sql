-- Complete catalog rows scaled to [0, 1] per feature.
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
, rows AS (SELECT * FROM catalog WHERE popularity IS NOT NULL AND NOT isnan(CAST(popularity AS DOUBLE)) AND key IS NOT NULL AND NOT isnan(CAST(key AS DOUBLE)) AND mode IS NOT NULL AND NOT isnan(CAST(mode AS DOUBLE)) AND time_signature IS NOT NULL AND NOT isnan(CAST(time_signature AS DOUBLE)) AND tempo IS NOT NULL AND NOT isnan(CAST(tempo AS DOUBLE)) AND acousticness IS NOT NULL AND NOT isnan(CAST(acousticness AS DOUBLE)) AND danceability IS NOT NULL AND NOT isnan(CAST(danceability AS DOUBLE)) AND energy IS NOT NULL AND NOT isnan(CAST(energy AS DOUBLE)) AND instrumentalness IS NOT NULL AND NOT isnan(CAST(instrumentalness AS DOUBLE)) AND liveness IS NOT NULL AND NOT isnan(CAST(liveness AS DOUBLE)) AND loudness IS NOT NULL AND NOT isnan(CAST(loudness AS DOUBLE)) AND speechiness IS NOT NULL AND NOT isnan(CAST(speechiness AS DOUBLE)) AND valence IS NOT NULL AND NOT isnan(CAST(valence AS DOUBLE))), st AS (SELECT min(CAST(popularity AS DOUBLE)) AS lo_popularity, max(CAST(popularity AS DOUBLE)) AS hi_popularity, min(CAST(key AS DOUBLE)) AS lo_key, max(CAST(key AS DOUBLE)) AS hi_key, min(CAST(mode AS DOUBLE)) AS lo_mode, max(CAST(mode AS DOUBLE)) AS hi_mode, min(CAST(time_signature AS DOUBLE)) AS lo_time_signature, max(CAST(time_signature AS DOUBLE)) AS hi_time_signature, min(CAST(tempo AS DOUBLE)) AS lo_tempo, max(CAST(tempo AS DOUBLE)) AS hi_tempo, min(CAST(acousticness AS DOUBLE)) AS lo_acousticness, max(CAST(acousticness AS DOUBLE)) AS hi_acousticness, min(CAST(danceability AS DOUBLE)) AS lo_danceability, max(CAST(danceability AS DOUBLE)) AS hi_danceability, min(CAST(energy AS DOUBLE)) AS lo_energy, max(CAST(energy AS DOUBLE)) AS hi_energy, min(CAST(instrumentalness AS DOUBLE)) AS lo_instrumentalness, max(CAST(instrumentalness AS DOUBLE)) AS hi_instrumentalness, min(CAST(liveness AS DOUBLE)) AS lo_liveness, max(CAST(liveness AS DOUBLE)) AS hi_liveness, min(CAST(loudness AS DOUBLE)) AS lo_loudness, max(CAST(loudness AS DOUBLE)) AS hi_loudness, min(CAST(speechiness AS DOUBLE)) AS lo_speechiness, max(CAST(speechiness AS DOUBLE)) AS hi_speechiness, min(CAST(valence AS DOUBLE)) AS lo_valence, max(CAST(valence AS DOUBLE)) AS hi_valence FROM rows)
SELECT id, CASE WHEN hi_popularity = lo_popularity THEN 0.5 ELSE (CAST(popularity AS DOUBLE) - lo_popularity) / (hi_popularity - lo_popularity) END AS popularity, CASE WHEN hi_key = lo_key THEN 0.5 ELSE (CAST(key AS DOUBLE) - lo_key) / (hi_key - lo_key) END AS key, CASE WHEN hi_mode = lo_mode THEN 0.5 ELSE (CAST(mode AS DOUBLE) - lo_mode) / (hi_mode - lo_mode) END AS mode, CASE WHEN hi_time_signature = lo_time_signature THEN 0.5 ELSE (CAST(time_signature AS DOUBLE) - lo_time_signature) / (hi_time_signature - lo_time_signature) END AS time_signature, CASE WHEN hi_tempo = lo_tempo THEN 0.5 ELSE (CAST(tempo AS DOUBLE) - lo_tempo) / (hi_tempo - lo_tempo) END AS tempo, CASE WHEN hi_acousticness = lo_acousticness THEN 0.5 ELSE (CAST(acousticness AS DOUBLE) - lo_acousticness) / (hi_acousticness - lo_acousticness) END AS acousticness, CASE WHEN hi_danceability = lo_danceability THEN 0.5 ELSE (CAST(danceability AS DOUBLE) - lo_danceability) / (hi_danceability - lo_danceability) END AS danceability, CASE WHEN hi_energy = lo_energy THEN 0.5 ELSE (CAST(energy AS DOUBLE) - lo_energy) / (hi_energy - lo_energy) END AS energy, CASE WHEN hi_instrumentalness = lo_instrumentalness THEN 0.5 ELSE (CAST(instrumentalness AS DOUBLE) - lo_instrumentalness) / (hi_instrumentalness - lo_instrumentalness) END AS instrumentalness, CASE WHEN hi_liveness = lo_liveness THEN 0.5 ELSE (CAST(liveness AS DOUBLE) - lo_liveness) / (hi_liveness - lo_liveness) END AS liveness, CASE WHEN hi_loudness = lo_loudness THEN 0.5 ELSE (CAST(loudness AS DOUBLE) - lo_loudness) / (hi_loudness - lo_loudness) END AS loudness, CASE WHEN hi_speechiness = lo_speechiness THEN 0.5 ELSE (CAST(speechiness AS DOUBLE) - lo_speechiness) / (hi_speechiness - lo_speechiness) END AS speechiness, CASE WHEN hi_valence = lo_valence THEN 0.5 ELSE (CAST(valence AS DOUBLE) - lo_valence) / (hi_valence - lo_valence) END AS valence
FROM rows, st
