WITH stored AS (
  SELECT user_id, struct_pack(user_name, user_age, user_country, created_at) AS was
  FROM users
  QUALIFY row_number() OVER (
    PARTITION BY user_id ORDER BY user_name, user_age, user_country, created_at
  ) = 1
), exported AS (
  SELECT user_id, struct_pack(user_name, user_age, user_country, created_at) AS now
  FROM (${user_records})
  QUALIFY row_number() OVER (PARTITION BY user_id ORDER BY object_key DESC, record_number DESC) = 1
)
SELECT user_id, unnest(coalesce(now, was)), CASE
  WHEN was IS NULL THEN 'inserted'
  WHEN now IS NULL THEN 'kept'
  WHEN was IS NOT DISTINCT FROM now THEN 'unchanged'
  ELSE 'updated'
END AS action
FROM stored FULL JOIN exported USING (user_id)
WHERE user_id IS NOT NULL
