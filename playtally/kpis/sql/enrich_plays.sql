SELECT s.*, p.* EXCLUDE (track_id), u.* EXCLUDE (user_id)
FROM songs s
JOIN plays p ON p.track_id = s.track_id
JOIN users u ON u.user_id = p.user_id
