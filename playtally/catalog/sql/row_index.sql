SELECT
  row_number() OVER (
    ORDER BY track_id, id, artists, album_name, track_name, popularity, duration_ms, track_genre
  ) - 1 AS "index",
  *
FROM songs
