WITH sides AS (
  SELECT *, false AS is_new FROM songs
  UNION ALL BY NAME
  SELECT *, true AS is_new FROM (${song_records})
), listings AS (
  SELECT
    track_id, track_genre,
    count(*) FILTER (NOT is_new) AS old_rows,
    count(*) FILTER (is_new) AS new_rows,
    list(DISTINCT content ORDER BY content) FILTER (NOT is_new) AS old_content,
    list(DISTINCT content ORDER BY content) FILTER (is_new) AS new_content
  FROM (
    SELECT *, struct_pack(artists, album_name, track_name, popularity, duration_ms) AS content
    FROM sides
  )
  WHERE track_id IS NOT NULL
  GROUP BY track_id, track_genre
)
SELECT
  track_id, track_genre,
  CASE WHEN old_rows = 0 THEN 'added' WHEN new_rows = 0 THEN 'removed' ELSE 'changed' END AS change,
  old_rows, new_rows
FROM listings
WHERE old_content IS DISTINCT FROM new_content
