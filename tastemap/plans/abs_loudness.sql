-- The catalog with loudness as its absolute value.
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
SELECT id, popularity, key, mode, time_signature, tempo, acousticness, danceability, energy, instrumentalness, liveness, abs(loudness) AS loudness, speechiness, valence FROM catalog
