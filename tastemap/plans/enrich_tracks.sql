-- Current tracks with audio features attached; tracks without features keep nulls.
WITH cur AS (
  SELECT * FROM (SELECT *, row_number() OVER (PARTITION BY id ORDER BY updated_at DESC) AS rn FROM tracks) WHERE rn = 1
), af AS (
  SELECT * FROM (SELECT *, row_number() OVER (PARTITION BY id) AS rn FROM audio_features) WHERE rn = 1
)
SELECT c.id, c.popularity, af.id IS NOT NULL AS has_features, af.key, af.mode, af.time_signature, af.tempo,
       af.acousticness, af.danceability, af.energy, af.instrumentalness, af.liveness, af.loudness,
       af.speechiness, af.valence
FROM cur c LEFT JOIN af ON c.id = af.id
