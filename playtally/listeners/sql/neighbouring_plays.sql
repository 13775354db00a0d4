-- Distinct plays with the microseconds since the user's previous play and until the next one.
SELECT
  *,
  epoch_us(listen_time) - epoch_us(lag(listen_time) OVER in_order) AS since_us,
  epoch_us(lead(listen_time) OVER in_order) - epoch_us(listen_time) AS until_us,
  lead(track_id) OVER in_order AS next_track_id
FROM (${distinct_plays})
WINDOW in_order AS (PARTITION BY user_id ORDER BY listen_time, track_id)
