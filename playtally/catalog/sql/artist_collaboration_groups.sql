WITH names AS (
  SELECT DISTINCT artists, artist FROM (${credited_artists})
), links AS MATERIALIZED (
  SELECT DISTINCT x.artist AS a, y.artist AS b FROM names x JOIN names y USING (artists)
)
SELECT node AS artist, group_id, group_size, count(*) - 1 AS collaborators
FROM (${connected_groups}) JOIN links ON a = node
GROUP BY ALL
