-- The good records of the account export.
WITH files AS (FROM user_files)
SELECT
  object_key, record_number,
  max(as_integer) FILTER (name = 'user_id') AS user_id,
  max(text) FILTER (name = 'user_name') AS user_name,
  max(as_integer) FILTER (name = 'user_age') AS user_age,
  max(text) FILTER (name = 'user_country') AS user_country,
  max(text) FILTER (name = 'created_at') AS created_at,
  max(text) FILTER (name = 'tier') AS tier
FROM (${csv_cells})
WHERE NOT surplus
GROUP BY object_key, record_number
HAVING NOT bool_or(name IN ('user_id', 'user_age') AND text IS NOT NULL AND as_integer IS NULL)
