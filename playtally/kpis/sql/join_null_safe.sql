SELECT s.id, s.track_id, s.track_genre, p.user_id, p.listen_time, u.user_name, u.user_country
FROM songs s
JOIN plays p ON p.track_id IS NOT DISTINCT FROM s.track_id
JOIN users u ON u.user_id IS NOT DISTINCT FROM p.user_id
