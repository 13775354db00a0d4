WITH files AS (${all_csv_files}), headers AS (
  SELECT object_key.source AS table_name, name AS column_name, count(*) AS file_count
  FROM (SELECT object_key, unnest(header) AS name FROM (${csv_rows}) WHERE record_number = 0)
  GROUP BY ALL
), kinds AS (
  SELECT object_key.source AS table_name, name AS column_name, CASE
    WHEN as_integer IS NOT NULL THEN 'integer'
    WHEN regexp_full_match(text, '-?[0-9]+\.[0-9]+') THEN 'decimal'
    WHEN as_time IS NOT NULL THEN 'time'
    ELSE 'text'
  END AS kind
  FROM (${csv_cells})
  WHERE text IS NOT NULL
)
SELECT
  table_name, column_name, file_count,
  count(*) FILTER (kind = 'integer') AS integer_count,
  count(*) FILTER (kind = 'decimal') AS decimal_count,
  count(*) FILTER (kind = 'time') AS time_count,
  count(*) FILTER (kind = 'text') AS text_count,
  CASE
    WHEN count(kind) = 0 THEN 'empty'
    WHEN bool_and(kind = 'integer') THEN 'integer'
    WHEN bool_and(kind IN ('integer', 'decimal')) THEN 'decimal'
    WHEN bool_and(kind = 'time') THEN 'time'
    ELSE 'text'
  END AS inferred_type
FROM headers LEFT JOIN kinds USING (table_name, column_name)
GROUP BY table_name, column_name, file_count
