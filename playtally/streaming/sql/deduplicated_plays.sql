SELECT DISTINCT user_id, track_id, listen_time FROM plays
