SELECT track_id, count(track_genre) > 0 AS held_out
FROM songs
WHERE track_id IS NOT NULL
GROUP BY track_id
HAVING NOT held_out OR regexp_matches(track_id, '[0-9]$')
