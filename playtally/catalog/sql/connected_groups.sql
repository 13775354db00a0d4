-- The lowest node that each node reaches in the relation `links`, which is symmetric and reflexive.
WITH RECURSIVE lowest (node, group_id) USING KEY (node) AS (
  SELECT DISTINCT a, a FROM links
  UNION ALL
  SELECT links.b, min(changed.group_id)
  FROM lowest changed
  JOIN links ON links.a = changed.node
  JOIN recurring.lowest known ON known.node = links.b
  WHERE changed.group_id < known.group_id
  GROUP BY links.b
)
SELECT *, count(*) OVER (PARTITION BY group_id) AS group_size FROM lowest
