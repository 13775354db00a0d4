-- The KPI table's rows for the relation `joined`, for each value of its column `part`.
SELECT
  part, track_genre, listen_count,
  average_track_duration AS avg_track_duration_sec,
  CAST(popularity_index AS DOUBLE) AS popularity_index,
  most_popular_track,
  "hour" AS stream_hour,
  unique_listeners, top_artists, track_diversity_index, kpi_type
FROM (
  SELECT *, 'genre' AS kpi_type FROM (${genre_measures})
  UNION ALL BY NAME
  SELECT *, 'hourly' AS kpi_type FROM (${hourly_measures})
)
