WITH tracks AS (
  SELECT *, count(*) OVER (PARTITION BY artists, album_name) AS track_count
  FROM (SELECT DISTINCT artists, album_name, track_id FROM (${fill_song_defaults}))
  WHERE track_id IS NOT NULL
), per_user AS (
  SELECT
    artists, album_name, track_count, user_id,
    count(p.track_id) AS plays, count(DISTINCT p.track_id) AS heard
  FROM tracks t LEFT JOIN plays p ON p.track_id = t.track_id
  GROUP BY ALL
)
SELECT
  artists, album_name, track_count,
  CAST(sum(plays) AS BIGINT) AS play_count,
  count(user_id) AS unique_listeners,
  count(user_id) FILTER (heard = track_count) AS complete_listeners
FROM per_user
GROUP BY artists, album_name, track_count
