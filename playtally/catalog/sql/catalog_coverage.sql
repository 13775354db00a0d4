WITH tracks AS (
  SELECT track_genre, g.track_id, count(p.track_id) AS n
  FROM (${track_genres}) g LEFT JOIN plays p ON p.track_id = g.track_id
  GROUP BY ALL
), spread AS (
  SELECT track_genre, sum(abs(a.n - b.n)) AS differences
  FROM tracks a JOIN tracks b USING (track_genre)
  GROUP BY track_genre
)
SELECT
  track_genre,
  count(*) AS track_count,
  count(*) FILTER (n = 0) AS unplayed_tracks,
  CAST(sum(n) AS BIGINT) AS play_count,
  differences / nullif(2 * count(*) * sum(n), 0) AS gini
FROM tracks JOIN spread USING (track_genre)
GROUP BY track_genre, differences
