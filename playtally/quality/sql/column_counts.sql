SELECT
  table_name, column_name,
  CAST(sum(n) AS BIGINT) AS row_count,
  CAST(coalesce(sum(n) FILTER (value IS NOT NULL), 0) AS BIGINT) AS non_null_count,
  CAST(sum(n) FILTER (value IS NULL) AS BIGINT) AS null_count,
  count(value) AS distinct_count,
  CAST(coalesce(max(n) FILTER (value IS NOT NULL), 0) AS BIGINT) AS top_value_count
FROM (SELECT table_name, column_name, value, sum(weight) AS n FROM (${column_values}) GROUP BY ALL)
GROUP BY table_name, column_name
