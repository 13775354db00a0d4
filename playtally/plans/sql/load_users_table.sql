SELECT
  row_number() OVER (ORDER BY object_key, record_number) - 1 AS "index",
  user_id, user_name, user_age, user_country, created_at
FROM (${user_records})
