WITH signups AS (
  SELECT user_id, TRY_CAST(created_at[:10] AS DATE) AS day
  FROM users
  WHERE user_id IS NOT NULL AND regexp_full_match(created_at[:10], '\d{4}-\d\d-\d\d')
), members AS (
  SELECT user_id, CAST(date_trunc('week', min(day)) AS DATE) AS cohort_week
  FROM signups
  WHERE year(day) >= 1900
  GROUP BY user_id
)
SELECT
  cohort_week,
  CAST((CAST(listen_time AS DATE) - cohort_week) // 7 AS INTEGER) AS week_number,
  cohort_size,
  count(DISTINCT user_id) AS active_users,
  active_users / cohort_size AS retention
FROM (SELECT *, count(*) OVER (PARTITION BY cohort_week) AS cohort_size FROM members)
JOIN plays USING (user_id)
WHERE listen_time >= cohort_week
GROUP BY cohort_week, week_number, cohort_size
