SELECT user_id, track_id, listen_time, source_file, landed_at, CASE
  WHEN track_id IS NULL THEN 'null_track'
  WHEN song_rows = 0 THEN 'unknown_track'
  WHEN user_id IS NULL THEN 'null_user'
  WHEN user_rows = 0 THEN 'unknown_user'
  WHEN listen_time IS NULL THEN 'null_time'
END AS reason
FROM (${play_matches})
WHERE reason IS NOT NULL
