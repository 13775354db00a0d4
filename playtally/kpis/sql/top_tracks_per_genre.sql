SELECT
  track_genre,
  CAST(row_number() OVER (PARTITION BY track_genre ORDER BY count(*) DESC, track_id) AS INTEGER)
    AS rank,
  track_id,
  count(*) AS play_count,
  count(*) / sum(count(*)) OVER (PARTITION BY track_genre) AS genre_share
FROM (${enrich_plays})
WHERE track_genre IS NOT NULL
GROUP BY track_genre, track_id
QUALIFY rank <= 10
