WITH counts AS (
  SELECT
    CAST(listen_time AS DATE) AS listen_date,
    CAST(CAST(landed_at AS DATE) - CAST(listen_time AS DATE) AS INTEGER) AS lag_days,
    count(*) AS play_count
  FROM plays
  WHERE listen_time IS NOT NULL
  GROUP BY ALL
)
SELECT *, sum(play_count) OVER (PARTITION BY listen_date ORDER BY lag_days)
  / sum(play_count) OVER (PARTITION BY listen_date) AS complete_share
FROM counts
