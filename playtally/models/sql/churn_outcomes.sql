SELECT
  user_id,
  count(*) FILTER (listen_time >= '2025-04-07' AND listen_time < '2025-04-14') = 0 AS churned
FROM plays
WHERE user_id IS NOT NULL
GROUP BY user_id
HAVING min(listen_time) < '2025-04-07'
