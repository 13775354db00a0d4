SELECT * REPLACE (
  coalesce(artists, 'Unknown Artist') AS artists,
  coalesce(album_name, 'Unknown Album') AS album_name,
  coalesce(track_name, 'Unknown Track') AS track_name
)
FROM songs
