WITH credited AS (
  SELECT *, count(*) OVER (PARTITION BY artist, track_id) AS track_plays
  FROM plays JOIN (SELECT DISTINCT track_id, artist FROM (${credited_artists})) USING (track_id)
)
SELECT
  artist,
  count(*) AS play_count,
  count(DISTINCT user_id) AS unique_listeners,
  count(DISTINCT track_id) AS played_tracks,
  first(track_id ORDER BY track_plays DESC, track_id) AS top_track
FROM credited
GROUP BY artist
