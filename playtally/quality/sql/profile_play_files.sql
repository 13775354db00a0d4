WITH files AS (FROM play_files), expected AS (
  SELECT object_key, unnest(['user_id', 'track_id', 'listen_time']) AS name FROM files
), sizes AS (
  SELECT object_key, any_value(header) AS header, max(record_number) AS records
  FROM (${csv_rows})
  GROUP BY object_key
), filled AS (
  SELECT object_key, name, count(text) AS present, CASE name
    WHEN 'user_id' THEN count(as_integer) WHEN 'listen_time' THEN count(as_time) ELSE count(text)
  END AS readable
  FROM (${csv_cells})
  GROUP BY object_key, name
)
SELECT
  object_key,
  name AS column_name,
  coalesce(list_contains(header, name), false) AS in_header,
  coalesce(records, 0) AS record_count,
  coalesce(records, 0) - coalesce(present, 0) AS missing_count,
  coalesce(present - readable, 0) AS invalid_count
FROM expected LEFT JOIN sizes USING (object_key) LEFT JOIN filled USING (object_key, name)
