SELECT
  object_key, user_id, track_id, listen_time, CAST(hour(listen_time) AS INTEGER) AS "hour", device
FROM (${play_records})
