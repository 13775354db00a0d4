SELECT *, item_count > 0 AS ready, min(item_count) OVER () > 0 AS run_ready
FROM (
  SELECT 'users' AS input_name, count(*) AS item_count FROM users
  UNION ALL SELECT 'songs', count(*) FROM songs
  UNION ALL SELECT 'play_files', count(*) FROM play_files WHERE object_key NOT LIKE 'archive/%'
)
