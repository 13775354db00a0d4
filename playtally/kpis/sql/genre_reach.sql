-- The exact figures that the daily genre sketches estimate.
SELECT
  track_genre,
  period,
  CAST(date_trunc(period, listen_time) AS DATE) AS period_start,
  count(DISTINCT user_id) AS listeners
FROM (SELECT *, unnest(['day', 'week', 'month']) AS period FROM (${distinct_plays}))
JOIN (${track_genres}) USING (track_id)
GROUP BY ALL
