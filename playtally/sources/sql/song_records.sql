-- The good records of the song export.
WITH files AS (FROM song_files)
SELECT
  object_key, record_number,
  max(as_integer) FILTER (name = 'id') AS id,
  max(text) FILTER (name = 'track_id') AS track_id,
  max(text) FILTER (name = 'artists') AS artists,
  max(text) FILTER (name = 'album_name') AS album_name,
  max(text) FILTER (name = 'track_name') AS track_name,
  max(as_integer) FILTER (name = 'popularity') AS popularity,
  max(as_integer) FILTER (name = 'duration_ms') AS duration_ms,
  max(text) FILTER (name = 'track_genre') AS track_genre
FROM (${csv_cells})
WHERE NOT surplus
GROUP BY object_key, record_number
HAVING NOT bool_or(
  name IN ('id', 'popularity', 'duration_ms') AND text IS NOT NULL AND as_integer IS NULL
)
