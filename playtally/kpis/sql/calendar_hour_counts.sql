-- The exact figures that the hourly sketches estimate.
SELECT
  date_trunc('hour', listen_time) AS hour_start,
  count(*) AS play_count,
  count(DISTINCT user_id) AS unique_listeners,
  count(DISTINCT track_id) AS distinct_tracks
FROM (${enrich_plays})
WHERE listen_time IS NOT NULL
GROUP BY hour_start
