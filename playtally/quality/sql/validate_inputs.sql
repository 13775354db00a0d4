WITH checks (check_name, failed_rows, total_rows) AS (
  SELECT 'plays_null_user', count(*) - count(user_id), count(*) FROM plays
  UNION ALL SELECT 'plays_null_track', count(*) - count(track_id), count(*) FROM plays
  UNION ALL SELECT 'plays_null_time', count(*) - count(listen_time), count(*) FROM plays
  UNION ALL
  SELECT 'plays_future_time', count(*) FILTER (listen_time > landed_at), count(*) FROM plays
  UNION ALL
  SELECT 'plays_unknown_user', count(user_id) FILTER (user_rows = 0), count(*)
  FROM (${play_matches})
  UNION ALL
  SELECT 'plays_unknown_track', count(track_id) FILTER (song_rows = 0), count(*)
  FROM (${play_matches})
  UNION ALL SELECT 'songs_null_key', count(*) - count(track_id), count(*) FROM songs
  UNION ALL SELECT 'users_null_key', count(*) - count(user_id), count(*) FROM users
  UNION ALL
  SELECT 'songs_repeated_key', count(track_id) - count(DISTINCT track_id), count(*) FROM songs
  UNION ALL
  SELECT 'users_repeated_key', count(user_id) - count(DISTINCT user_id), count(*) FROM users
  UNION ALL SELECT 'songs_null_genre', count(*) - count(track_genre), count(*) FROM songs
  UNION ALL SELECT 'songs_bad_duration', count(*) FILTER (duration_ms <= 0), count(*) FROM songs
)
SELECT *, failed_rows = 0 AS passed FROM checks
