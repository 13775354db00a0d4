SELECT
  row_number() OVER (ORDER BY user_id, listen_time, track_id, source_file, landed_at) - 1
    AS position,
  *
FROM plays
QUALIFY position BETWEEN 2000 AND 2999
