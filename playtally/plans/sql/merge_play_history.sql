SELECT
  user_id, track_id, listen_time,
  count(*) AS copies,
  min(landed_at) AS first_landed_at,
  max(landed_at) AS last_landed_at,
  first(source_file ORDER BY landed_at, source_file) AS first_file
FROM plays
WHERE user_id IS NOT NULL AND track_id IS NOT NULL AND listen_time IS NOT NULL
GROUP BY user_id, track_id, listen_time
