-- Catalog rows whose twelve-feature vector is incomplete.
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
SELECT count(*) AS n_rows, count(*) FILTER (WHERE NOT (popularity IS NOT NULL AND NOT isnan(CAST(popularity AS DOUBLE)) AND key IS NOT NULL AND NOT isnan(CAST(key AS DOUBLE)) AND time_signature IS NOT NULL AND NOT isnan(CAST(time_signature AS DOUBLE)) AND tempo IS NOT NULL AND NOT isnan(CAST(tempo AS DOUBLE)) AND acousticness IS NOT NULL AND NOT isnan(CAST(acousticness AS DOUBLE)) AND danceability IS NOT NULL AND NOT isnan(CAST(danceability AS DOUBLE)) AND energy IS NOT NULL AND NOT isnan(CAST(energy AS DOUBLE)) AND instrumentalness IS NOT NULL AND NOT isnan(CAST(instrumentalness AS DOUBLE)) AND liveness IS NOT NULL AND NOT isnan(CAST(liveness AS DOUBLE)) AND loudness IS NOT NULL AND NOT isnan(CAST(loudness AS DOUBLE)) AND speechiness IS NOT NULL AND NOT isnan(CAST(speechiness AS DOUBLE)) AND valence IS NOT NULL AND NOT isnan(CAST(valence AS DOUBLE)))) AS null_vectors, count(*) FILTER (WHERE popularity IS NOT NULL AND NOT isnan(CAST(popularity AS DOUBLE)) AND key IS NOT NULL AND NOT isnan(CAST(key AS DOUBLE)) AND time_signature IS NOT NULL AND NOT isnan(CAST(time_signature AS DOUBLE)) AND tempo IS NOT NULL AND NOT isnan(CAST(tempo AS DOUBLE)) AND acousticness IS NOT NULL AND NOT isnan(CAST(acousticness AS DOUBLE)) AND danceability IS NOT NULL AND NOT isnan(CAST(danceability AS DOUBLE)) AND energy IS NOT NULL AND NOT isnan(CAST(energy AS DOUBLE)) AND instrumentalness IS NOT NULL AND NOT isnan(CAST(instrumentalness AS DOUBLE)) AND liveness IS NOT NULL AND NOT isnan(CAST(liveness AS DOUBLE)) AND loudness IS NOT NULL AND NOT isnan(CAST(loudness AS DOUBLE)) AND speechiness IS NOT NULL AND NOT isnan(CAST(speechiness AS DOUBLE)) AND valence IS NOT NULL AND NOT isnan(CAST(valence AS DOUBLE))) AS usable
FROM catalog
