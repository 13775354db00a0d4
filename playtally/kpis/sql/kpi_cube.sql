WITH joined AS (
  SELECT *, CAST(CASE WHEN user_age BETWEEN 0 AND 119 THEN user_age // 10 * 10 END AS INTEGER)
    AS age_band
  FROM (${enrich_plays})
)
SELECT
  CAST(grouping(track_genre, user_country, age_band) AS INTEGER) AS level,
  track_genre, user_country, age_band,
  count(*) AS play_count,
  count(DISTINCT user_id) AS unique_listeners,
  avg(duration_ms) AS average_track_duration,
  count(DISTINCT track_id) / count(*) AS track_diversity_index
FROM joined
GROUP BY CUBE (track_genre, user_country, age_band)
HAVING count(*) > 0
