-- The hourly KPIs of the relation `joined`, for each value of its column `part`.
WITH timed AS (
  SELECT *, CAST(hour(listen_time) AS INTEGER) AS "hour" FROM joined WHERE listen_time IS NOT NULL
), winners AS (
  SELECT part, "hour", artists AS winner
  FROM timed
  WHERE artists IS NOT NULL
  GROUP BY part, "hour", artists
  QUALIFY row_number() OVER (PARTITION BY part, "hour" ORDER BY count(*) DESC, artists) = 1
)
SELECT
  part,
  "hour",
  count(DISTINCT user_id) AS unique_listeners,
  min(winner) AS top_artists,
  count(DISTINCT track_id) / count(*) AS track_diversity_index
FROM timed LEFT JOIN winners USING (part, "hour")
GROUP BY part, "hour"
