WITH kept AS (
  SELECT listen_time AS starts, listen_time + to_microseconds(least(ms, 86400000) * 1000) AS ends
  FROM (${distinct_plays})
  JOIN (SELECT track_id, max(duration_ms) AS ms FROM songs GROUP BY ALL) USING (track_id)
  WHERE ms BETWEEN 1 AND 86400000
), changes (instant, change) AS (
  SELECT starts, 1 FROM kept
  UNION ALL SELECT ends, -1 FROM kept
  UNION ALL SELECT date_trunc('hour', starts), 0 FROM kept
), levels AS (
  SELECT instant, count(*) FILTER (change = 1) AS started,
    sum(sum(change)) OVER (ORDER BY instant) AS running
  FROM changes
  GROUP BY instant
)
SELECT
  date_trunc('hour', instant) AS hour_start,
  CAST(sum(started) AS BIGINT) AS started_plays,
  CAST(max(running) AS BIGINT) AS peak_plays,
  first(instant ORDER BY running DESC, instant) AS peak_time
FROM levels
GROUP BY hour_start
HAVING started_plays > 0
