-- A declared and an undeclared column of every song record that fits its header.
WITH files AS (FROM song_files)
SELECT
  texts[list_position(header, 'track_name')] AS track_name,
  CAST(texts[list_position(header, 'tempo')] AS DOUBLE) AS tempo
FROM (${csv_rows})
WHERE record_number > 0 AND len(fields) <= len(header)
