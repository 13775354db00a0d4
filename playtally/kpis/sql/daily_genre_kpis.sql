WITH joined AS (
  SELECT *, CAST(listen_time AS DATE) AS part FROM (${enrich_plays}) WHERE listen_time IS NOT NULL
)
SELECT part AS listen_date, * EXCLUDE (part) FROM (${genre_measures})
