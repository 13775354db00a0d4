WITH counts AS (
  SELECT
    date_trunc('hour', listen_time) AS hour_start,
    coalesce(artists, 'Unknown Artist') AS artists,
    count(*) AS play_count
  FROM (${enrich_plays})
  WHERE listen_time IS NOT NULL
  GROUP BY ALL
)
SELECT
  hour_start,
  CAST(row_number() OVER (PARTITION BY hour_start ORDER BY play_count DESC, artists) AS INTEGER)
    AS rank,
  artists,
  play_count
FROM counts
QUALIFY rank <= 5
