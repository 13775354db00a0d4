SELECT
  CAST(listen_time AS DATE) AS listen_date,
  count(*) AS play_count,
  count(DISTINCT object_key) AS file_count,
  count(DISTINCT user_id) AS unique_listeners,
  min(listen_time) AS first_time,
  max(listen_time) AS last_time
FROM (${play_records})
GROUP BY listen_date
