WITH numbered AS (
  SELECT *, count(*) FILTER (since_us IS NULL OR since_us > 1800000000)
    OVER (PARTITION BY user_id ORDER BY listen_time, track_id) AS n
  FROM (${neighbouring_plays})
)
SELECT
  user_id,
  CAST(n AS INTEGER) AS session_number,
  min(listen_time) AS session_start,
  max(listen_time) AS session_end,
  count(*) AS play_count,
  count(DISTINCT track_id) AS distinct_tracks,
  first(track_id ORDER BY listen_time, track_id) AS first_track,
  last(track_id ORDER BY listen_time, track_id) AS last_track
FROM numbered
GROUP BY user_id, n
