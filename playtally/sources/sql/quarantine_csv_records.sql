WITH files AS (${all_csv_files}), checked AS (
  SELECT *, list_position(CASE object_key.source
    WHEN 'play_files' THEN ['user_id', 'listen_time']
    WHEN 'song_files' THEN ['id', 'popularity', 'duration_ms']
    ELSE ['user_id', 'user_age']
  END, name) AS precedence
  FROM (${csv_cells})
), first_problem AS (
  FROM checked
  WHERE surplus OR precedence IS NOT NULL AND text IS NOT NULL
    AND CASE WHEN name = 'listen_time' THEN as_time IS NULL ELSE as_integer IS NULL END
  QUALIFY row_number() OVER (PARTITION BY object_key, record_number ORDER BY precedence) = 1
)
SELECT
  object_key.source AS table_name,
  object_key.key AS object_key,
  record_number,
  CASE WHEN surplus THEN 'surplus_fields' WHEN name = 'listen_time' THEN 'bad_time'
    ELSE 'bad_integer' END AS reason,
  CASE WHEN NOT surplus THEN name END AS column_name,
  CASE WHEN NOT surplus THEN text END AS field_text
FROM first_problem
