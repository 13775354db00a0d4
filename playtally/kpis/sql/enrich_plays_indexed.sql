WITH s AS (
  SELECT *, row_number() OVER (
    ORDER BY track_id, id, artists, album_name, track_name, popularity, duration_ms, track_genre
  ) - 1 AS index_x
  FROM songs
), u AS (
  SELECT *, row_number() OVER (
    ORDER BY user_id, user_name, user_age, user_country, created_at
  ) - 1 AS index_y
  FROM users
)
SELECT index_x, track_id, track_genre, user_id, listen_time, index_y, user_country
FROM s JOIN plays USING (track_id) JOIN u USING (user_id)
