WITH genres AS (
  SELECT track_genre, histogram(hour(listen_time)) AS seen, count(*) AS play_count
  FROM (${enrich_plays})
  WHERE track_genre IS NOT NULL AND listen_time IS NOT NULL
  GROUP BY track_genre
), matrix AS (
  SELECT track_genre, [CAST(coalesce(seen[h], 0) AS BIGINT) FOR h IN range(24)] AS plays_by_hour,
    play_count
  FROM genres
)
SELECT
  *,
  CAST(list_position(plays_by_hour, list_max(plays_by_hour)) - 1 AS INTEGER) AS peak_hour,
  list_max(plays_by_hour) / play_count AS peak_share
FROM matrix
