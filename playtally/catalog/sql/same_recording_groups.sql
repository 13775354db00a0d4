WITH listings AS (
  SELECT
    track_id,
    nullif(lower(trim(artists, ' ')), '') AS credit,
    nullif(lower(trim(track_name, ' ')), '') AS title,
    duration_ms
  FROM songs
  WHERE track_id IS NOT NULL
), links AS MATERIALIZED (
  SELECT x.track_id AS a, y.track_id AS b
  FROM listings x JOIN listings y USING (credit)
  WHERE x.title = y.title OR x.duration_ms = y.duration_ms AND x.duration_ms > 0
  UNION
  SELECT track_id, track_id FROM listings
)
SELECT
  node AS track_id,
  group_id AS recording_id,
  group_size,
  CAST(sum(count(p.track_id)) OVER (PARTITION BY group_id) AS BIGINT) AS recording_plays
FROM (${connected_groups}) LEFT JOIN plays p ON p.track_id = node
GROUP BY node, group_id, group_size
