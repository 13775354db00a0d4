SELECT
  table_name, column_name, row_count, null_count, distinct_count,
  CASE WHEN column_name IN ('artists', 'album_name', 'track_name') THEN 0 ELSE null_count END
    AS null_count_after
FROM (${column_counts})
WHERE table_name <> 'plays'
