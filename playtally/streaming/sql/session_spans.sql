WITH gaps AS (
  SELECT user_id, listen_time, epoch_us(listen_time)
    - epoch_us(lag(listen_time) OVER (PARTITION BY user_id ORDER BY listen_time)) AS since_us
  FROM plays
  WHERE user_id IS NOT NULL AND listen_time IS NOT NULL
), numbered AS (
  SELECT *, count(*) FILTER (since_us > 1800000000)
    OVER (PARTITION BY user_id ORDER BY listen_time) AS n
  FROM gaps
)
SELECT
  user_id, min(listen_time) AS session_start, max(listen_time) AS session_end,
  count(*) AS play_count
FROM numbered
GROUP BY user_id, n
