WITH visits AS (
  SELECT DISTINCT
    user_id,
    CAST(listen_time AS DATE) AS day,
    CAST(min(listen_time) OVER (PARTITION BY user_id) AS DATE) AS first_day
  FROM plays
  WHERE user_id IS NOT NULL AND listen_time IS NOT NULL
)
SELECT
  listen_date,
  count(*) FILTER (day = listen_date) AS listeners_1d,
  count(DISTINCT user_id) FILTER (day > listen_date - 7) AS listeners_7d,
  count(DISTINCT user_id) AS listeners_28d,
  count(*) FILTER (first_day = listen_date) AS new_listeners
FROM (SELECT DISTINCT day AS listen_date FROM visits)
JOIN visits ON day BETWEEN listen_date - 27 AND listen_date
GROUP BY listen_date
