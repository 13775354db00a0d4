WITH voted AS (
  SELECT
    *,
    count(artists) OVER (PARTITION BY track_id, artists) AS artist_votes,
    count(album_name) OVER (PARTITION BY track_id, album_name) AS album_votes,
    count(track_name) OVER (PARTITION BY track_id, track_name) AS name_votes
  FROM songs
  WHERE track_id IS NOT NULL
)
SELECT
  track_id,
  coalesce(first(artists ORDER BY artist_votes DESC, artists), 'Unknown Artist') AS artists,
  coalesce(first(album_name ORDER BY album_votes DESC, album_name), 'Unknown Album') AS album_name,
  coalesce(first(track_name ORDER BY name_votes DESC, track_name), 'Unknown Track') AS track_name,
  max(popularity) AS popularity,
  max(duration_ms) AS duration_ms,
  list_sort(list_distinct(list(track_genre))) AS genres,
  count(*) AS listing_count
FROM voted
GROUP BY track_id
