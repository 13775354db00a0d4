WITH joined AS (SELECT *, landed_at < TIMESTAMP '2025-03-24' AS part FROM (${enrich_plays}))
SELECT * EXCLUDE (part) FROM (${kpi_rows})
