WITH joined AS (SELECT *, 0 AS part FROM (${enrich_plays}))
SELECT * EXCLUDE (part) FROM (${genre_measures}) ORDER BY track_genre
