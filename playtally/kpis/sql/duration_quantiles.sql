WITH placed AS (
  SELECT
    track_genre, duration_ms,
    row_number() OVER (PARTITION BY track_genre ORDER BY duration_ms) AS place,
    count(*) OVER (PARTITION BY track_genre) AS n
  FROM (${enrich_plays})
  WHERE track_genre IS NOT NULL AND duration_ms IS NOT NULL
)
SELECT
  track_genre,
  count(*) AS play_count,
  min(duration_ms) FILTER (100 * place >= 50 * n) AS p50_ms,
  min(duration_ms) FILTER (100 * place >= 90 * n) AS p90_ms,
  min(duration_ms) FILTER (100 * place >= 99 * n) AS p99_ms
FROM placed
GROUP BY track_genre
