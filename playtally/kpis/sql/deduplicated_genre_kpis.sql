WITH listings AS (
  SELECT track_id, track_genre, max(duration_ms) AS duration_ms, max(popularity) AS popularity
  FROM songs
  GROUP BY ALL
), joined AS (
  SELECT *, 0 AS id, 0 AS part
  FROM (SELECT DISTINCT user_id, track_id, listen_time FROM plays) JOIN listings USING (track_id)
  WHERE user_id IN (SELECT user_id FROM users)
)
SELECT * EXCLUDE (part) FROM (${genre_measures})
