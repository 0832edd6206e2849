-- Latest successful creation per listener and run date, with creation and failure counts.
SELECT user_id, run_date,
       arg_max(playlist_id, (created_at, playlist_id)) FILTER (WHERE status = 201 AND playlist_id IS NOT NULL) AS playlist_id,
       max(created_at) FILTER (WHERE status = 201 AND playlist_id IS NOT NULL) AS created_at,
       count(*) FILTER (WHERE status = 201 AND playlist_id IS NOT NULL) AS n_created,
       count(*) FILTER (WHERE status <> 201) AS n_failed
FROM created_playlists
GROUP BY user_id, run_date
HAVING count(*) FILTER (WHERE status = 201 AND playlist_id IS NOT NULL) > 0
