SELECT
  CAST(row_number() OVER (
    ORDER BY listen_time, user_id, track_id, track_genre, artists, track_name, user_country
  ) - 1 AS INTEGER) AS position,
  listen_time, user_id, track_id, track_genre, artists, track_name, user_country
FROM (${enrich_plays})
QUALIFY position < 5
