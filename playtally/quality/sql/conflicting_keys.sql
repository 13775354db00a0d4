WITH s AS (
  SELECT track_id, count(*) AS row_count, count(DISTINCT songs) AS distinct_rows, [
    if(count(DISTINCT [id]) > 1, 'id', NULL),
    if(count(DISTINCT [artists]) > 1, 'artists', NULL),
    if(count(DISTINCT [album_name]) > 1, 'album_name', NULL),
    if(count(DISTINCT [track_name]) > 1, 'track_name', NULL),
    if(count(DISTINCT [popularity]) > 1, 'popularity', NULL),
    if(count(DISTINCT [duration_ms]) > 1, 'duration_ms', NULL),
    if(count(DISTINCT [track_genre]) > 1, 'track_genre', NULL)
  ] AS names
  FROM songs
  GROUP BY track_id
), u AS (
  SELECT user_id, count(*) AS row_count, count(DISTINCT users) AS distinct_rows, [
    if(count(DISTINCT [user_name]) > 1, 'user_name', NULL),
    if(count(DISTINCT [user_age]) > 1, 'user_age', NULL),
    if(count(DISTINCT [user_country]) > 1, 'user_country', NULL),
    if(count(DISTINCT [created_at]) > 1, 'created_at', NULL)
  ] AS names
  FROM users
  GROUP BY user_id
), both_tables AS (
  SELECT 'songs' AS table_name, track_id AS key_value, row_count, distinct_rows, names,
    (SELECT count(*) FROM plays p WHERE p.track_id = s.track_id) AS play_count
  FROM s
  UNION ALL
  SELECT 'users', CAST(user_id AS VARCHAR), row_count, distinct_rows, names,
    (SELECT count(*) FROM plays p WHERE p.user_id = u.user_id)
  FROM u
)
SELECT
  table_name, key_value, row_count, distinct_rows,
  [n FOR n IN names IF n IS NOT NULL] AS differing_columns, play_count
FROM both_tables
WHERE key_value IS NOT NULL AND row_count > 1
