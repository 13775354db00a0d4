-- Every play with the number of song rows and user rows that it joins.
SELECT plays.*, coalesce(s.n, 0) AS song_rows, coalesce(u.n, 0) AS user_rows
FROM plays
LEFT JOIN (SELECT track_id, count(*) AS n FROM songs GROUP BY ALL) s USING (track_id)
LEFT JOIN (SELECT user_id, count(*) AS n FROM users GROUP BY ALL) u USING (user_id)
