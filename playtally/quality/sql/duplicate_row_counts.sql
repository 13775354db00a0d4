SELECT *, row_count - distinct_rows AS duplicate_rows
FROM (
  SELECT 'songs' AS table_name, count(*) AS row_count, count(DISTINCT s) AS distinct_rows
  FROM songs s
  UNION ALL SELECT 'users', count(*), count(DISTINCT u) FROM users u
  UNION ALL SELECT 'plays', count(*), count(DISTINCT (user_id, track_id, listen_time)) FROM plays
)
