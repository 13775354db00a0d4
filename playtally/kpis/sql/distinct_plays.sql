SELECT DISTINCT user_id, track_id, listen_time
FROM plays
WHERE user_id IS NOT NULL AND track_id IS NOT NULL AND listen_time IS NOT NULL
