WITH joined AS (SELECT *, date_trunc('hour', listen_time) AS part FROM (${enrich_plays}))
SELECT part AS hour_start, * EXCLUDE (part, "hour") FROM (${hourly_measures})
