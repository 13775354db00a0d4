-- Each country's true plays in the hours from the cutoff, and its hourly mean of the week before.
WITH located AS (
  SELECT user_country, date_trunc('hour', listen_time) AS hour_start, count(*) AS n
  FROM plays JOIN (SELECT DISTINCT user_id, user_country FROM users) USING (user_id)
  WHERE user_country IS NOT NULL
  GROUP BY ALL
), countries AS (
  SELECT user_country, coalesce(sum(n) FILTER (hour_start >= '2025-03-31'), 0) / 168 AS flat
  FROM located
  WHERE hour_start < '2025-04-07'
  GROUP BY user_country
), grid AS (
  SELECT *, TIMESTAMP '2025-04-07' + to_hours(unnest(range(168))) AS hour_start FROM countries
)
SELECT user_country, hour_start, coalesce(n, 0) AS actual_plays, flat
FROM grid LEFT JOIN located USING (user_country, hour_start)
