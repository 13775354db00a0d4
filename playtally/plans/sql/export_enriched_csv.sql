SELECT
  s.* EXCLUDE (object_key, record_number),
  p.user_id, p.listen_time,
  u.user_name, u.user_age, u.user_country, u.created_at
FROM (${song_records}) s
JOIN (${play_records}) p ON p.track_id = s.track_id
JOIN (${user_records}) u ON u.user_id = p.user_id
