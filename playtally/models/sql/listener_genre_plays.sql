SELECT user_id, track_genre, count(*) AS plays
FROM plays JOIN (${track_genres}) USING (track_id)
WHERE user_id IS NOT NULL
GROUP BY ALL
