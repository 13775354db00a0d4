WITH windowed AS (
  SELECT
    track_id,
    time_bucket(INTERVAL 6 HOURS, listen_time) - to_hours(unnest([0, 6, 12, 18])) AS window_start
  FROM plays
  WHERE track_id IS NOT NULL AND listen_time IS NOT NULL
)
SELECT
  window_start,
  window_start + INTERVAL 24 HOURS AS window_end,
  CAST(row_number() OVER (PARTITION BY window_start ORDER BY count(*) DESC, track_id) AS INTEGER)
    AS rank,
  track_id,
  count(*) AS play_count
FROM windowed
GROUP BY window_start, track_id
QUALIFY rank <= 5
