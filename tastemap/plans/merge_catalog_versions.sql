-- Latest version of every track id (copies share id and updated_at).
SELECT id, name, artist_id, album_id, popularity, duration_ms, explicit, release_date, updated_at
FROM (SELECT *, row_number() OVER (PARTITION BY id ORDER BY updated_at DESC) AS rn FROM tracks)
WHERE rn = 1
