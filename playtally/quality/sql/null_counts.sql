SELECT table_name, column_name, row_count, null_count FROM (${column_counts})
