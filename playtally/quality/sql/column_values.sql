-- Every value of plays, songs and users as text with weight 1, and each column once with weight 0.
WITH p AS (
  SELECT 1 AS weight, CAST(COLUMNS(*) AS VARCHAR) FROM plays UNION ALL BY NAME SELECT 0 AS weight
), s AS (
  SELECT 1 AS weight, CAST(COLUMNS(*) AS VARCHAR) FROM songs UNION ALL BY NAME SELECT 0 AS weight
), u AS (
  SELECT 1 AS weight, CAST(COLUMNS(*) AS VARCHAR) FROM users UNION ALL BY NAME SELECT 0 AS weight
)
SELECT 'plays' AS table_name, *
FROM p UNPIVOT INCLUDE NULLS (value FOR column_name IN (COLUMNS(* EXCLUDE (weight))))
UNION ALL
SELECT 'songs', *
FROM s UNPIVOT INCLUDE NULLS (value FOR column_name IN (COLUMNS(* EXCLUDE (weight))))
UNION ALL
SELECT 'users', *
FROM u UNPIVOT INCLUDE NULLS (value FOR column_name IN (COLUMNS(* EXCLUDE (weight))))
