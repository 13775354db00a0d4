SELECT u.*, p.user_id AS listener_id, p.track_id, p.listen_time
FROM users u JOIN plays p ON u.user_id = p.user_id
