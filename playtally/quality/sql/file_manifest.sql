SELECT *, count(*) OVER (PARTITION BY archive_key) > 1 AS collides
FROM (
  SELECT
    object_key,
    strlen(body) AS size_bytes,
    NOT contains(object_key, '/') AS top_level,
    starts_with(object_key, 'archive/') AS archived,
    'archive/' || string_split(object_key, '/')[-1] AS archive_key
  FROM play_files
)
