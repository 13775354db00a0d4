SELECT
  user_id, track_id, listen_time, CAST(hour(listen_time) AS INTEGER) AS "hour",
  artists, album_name, track_name, track_genre, user_country
FROM plays JOIN (${fill_song_defaults}) USING (track_id) JOIN users USING (user_id)
