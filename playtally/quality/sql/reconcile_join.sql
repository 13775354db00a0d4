SELECT
  CAST(landed_at AS DATE) AS landed_date,
  count(*) AS input_plays,
  count(*) FILTER (song_rows = 0) AS lost_at_songs,
  count(*) FILTER (song_rows > 0 AND user_rows = 0) AS lost_at_users,
  count(*) FILTER (song_rows > 0 AND user_rows > 0) AS matched_plays,
  CAST(sum(song_rows * user_rows) AS BIGINT) AS joined_rows,
  joined_rows / nullif(matched_plays, 0) AS inflation
FROM (${play_matches})
GROUP BY landed_date
