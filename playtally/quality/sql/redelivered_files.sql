SELECT
  object_key,
  landed_at,
  first_value(object_key) OVER (PARTITION BY body ORDER BY landed_at, object_key) AS original_key,
  strlen(body) AS size_bytes
FROM play_files
WHERE body <> ''
QUALIFY original_key <> object_key
