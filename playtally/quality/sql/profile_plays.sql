SELECT
  column_name,
  CASE WHEN column_name = 'user_id' THEN 'bigint'
    WHEN column_name IN ('track_id', 'source_file') THEN 'string'
    ELSE 'timestamp_ntz' END AS data_type,
  row_count, non_null_count, null_count, distinct_count, top_value_count
FROM (${column_counts})
WHERE table_name = 'plays'
