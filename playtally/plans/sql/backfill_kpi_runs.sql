WITH joined AS (SELECT *, CAST(landed_at AS DATE) AS part FROM (${enrich_plays}))
SELECT part AS run_date, * EXCLUDE (part) FROM (${kpi_rows})
