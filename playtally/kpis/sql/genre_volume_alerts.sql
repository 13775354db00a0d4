WITH daily AS (
  SELECT track_genre, CAST(listen_time AS DATE) AS day, count(*) AS n
  FROM (${enrich_plays})
  WHERE track_genre IS NOT NULL AND listen_time IS NOT NULL
  GROUP BY ALL
), examined AS (
  SELECT DISTINCT day AS listen_date FROM daily WHERE day >= (SELECT min(day) + 7 FROM daily)
), compared AS (
  SELECT
    track_genre, listen_date,
    CAST(coalesce(sum(n) FILTER (day = listen_date), 0) AS BIGINT) AS play_count,
    sum(n) FILTER (day < listen_date) AS week
  FROM examined JOIN daily ON day BETWEEN listen_date - 7 AND listen_date
  GROUP BY track_genre, listen_date
)
SELECT
  track_genre, listen_date, play_count, week / 7 AS baseline,
  CASE WHEN 7 * play_count >= 2 * week THEN 'spike' ELSE 'drop' END AS alert
FROM compared
WHERE week >= 35 AND (7 * play_count >= 2 * week OR 14 * play_count <= week)
