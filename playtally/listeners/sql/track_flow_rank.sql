WITH RECURSIVE edges AS MATERIALIZED (
  SELECT track_id, next_track_id, count(*) / sum(count(*)) OVER (PARTITION BY track_id) AS share
  FROM (${neighbouring_plays})
  WHERE until_us <= 1800000000 AND track_id <> next_track_id
  GROUP BY track_id, next_track_id
), nodes AS MATERIALIZED (
  SELECT track_id, track_id NOT IN (SELECT track_id FROM edges) AS stranded, count(*) OVER () AS n
  FROM (SELECT DISTINCT track_id FROM (${distinct_plays}))
), scores AS (
  SELECT 0 AS step, track_id, stranded, 1 / n AS score FROM nodes
  UNION ALL
  SELECT
    (SELECT max(step) FROM scores) + 1, track_id, stranded,
    0.15 / n + 0.85 * (
      coalesce(inflow, 0) + (SELECT coalesce(sum(score) FILTER (stranded), 0) FROM scores) / n
    )
  FROM nodes
  LEFT JOIN (
    SELECT next_track_id AS track_id, sum(share * score) AS inflow
    FROM scores JOIN edges USING (track_id)
    GROUP BY next_track_id
  ) USING (track_id)
  WHERE (SELECT max(step) FROM scores) < 10
)
SELECT track_id, score FROM scores WHERE step = 10
