SELECT 'table' AS origin, * FROM users
UNION ALL BY NAME
SELECT 'export' AS origin, * EXCLUDE (object_key, record_number) FROM (${user_records})
