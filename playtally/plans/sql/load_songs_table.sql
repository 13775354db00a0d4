SELECT
  row_number() OVER (ORDER BY object_key, record_number) - 1 AS "index",
  id,
  track_id,
  coalesce(artists, 'Unknown Artist') AS artists,
  coalesce(album_name, 'Unknown Album') AS album_name,
  coalesce(track_name, 'Unknown Track') AS track_name,
  popularity,
  duration_ms,
  track_genre
FROM (${song_records})
