-- The good records of the play files.
WITH files AS (FROM play_files)
SELECT
  object_key, record_number,
  max(as_integer) FILTER (name = 'user_id') AS user_id,
  max(text) FILTER (name = 'track_id') AS track_id,
  max(as_time) FILTER (name = 'listen_time') AS listen_time,
  max(text) FILTER (name = 'device') AS device
FROM (${csv_cells})
WHERE NOT surplus
GROUP BY object_key, record_number
HAVING NOT bool_or(text IS NOT NULL AND (
  name = 'user_id' AND as_integer IS NULL OR name = 'listen_time' AND as_time IS NULL
))
