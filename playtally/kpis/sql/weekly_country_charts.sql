WITH counts AS (
  SELECT
    user_country, CAST(date_trunc('week', listen_time) AS DATE) AS week_start, track_id,
    count(*) AS play_count
  FROM (${distinct_plays}) JOIN (SELECT DISTINCT user_id, user_country FROM users) USING (user_id)
  WHERE user_country IS NOT NULL
  GROUP BY ALL
), ranked AS (
  SELECT *, CAST(row_number() OVER (
    PARTITION BY user_country, week_start ORDER BY play_count DESC, track_id
  ) AS INTEGER) AS rank
  FROM counts
)
SELECT w.user_country, w.week_start, w.rank, w.track_id, w.play_count, b.rank AS previous_rank
FROM ranked w
LEFT JOIN ranked b
  ON b.user_country = w.user_country AND b.track_id = w.track_id AND b.week_start = w.week_start - 7
WHERE w.rank <= 10
