WITH audience AS (
  SELECT *, count(*) OVER (PARTITION BY track_genre) AS size
  FROM (SELECT DISTINCT user_id, track_genre FROM plays JOIN (${track_genres}) USING (track_id))
  WHERE user_id IS NOT NULL
)
SELECT
  a.track_genre AS genre_a,
  b.track_genre AS genre_b,
  count(*) AS shared_listeners,
  count(*) / (a.size + b.size - count(*)) AS jaccard
FROM audience a JOIN audience b ON a.user_id = b.user_id AND a.track_genre < b.track_genre
GROUP BY a.track_genre, b.track_genre, a.size, b.size
