SELECT
  track_id,
  CAST(row_number() OVER (PARTITION BY track_id ORDER BY count(*) DESC, next_track_id) AS INTEGER)
    AS rank,
  next_track_id,
  count(*) AS transition_count,
  count(*) / sum(count(*)) OVER (PARTITION BY track_id) AS probability
FROM (${neighbouring_plays})
WHERE until_us <= 1800000000
GROUP BY track_id, next_track_id
QUALIFY rank <= 3
