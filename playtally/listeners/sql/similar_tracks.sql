WITH baskets AS (
  SELECT *, count(*) OVER (PARTITION BY track_id) AS held
  FROM (
    SELECT DISTINCT user_id, CAST(listen_time AS DATE) AS day, track_id FROM (${distinct_plays})
  )
), scored AS (
  SELECT
    a.track_id,
    b.track_id AS similar_track_id,
    count(*) AS shared_baskets,
    count(*) / (a.held + b.held - count(*)) AS jaccard
  FROM baskets a JOIN baskets b USING (user_id, day)
  WHERE a.track_id <> b.track_id
  GROUP BY a.track_id, b.track_id, a.held, b.held
  HAVING count(*) >= 2
)
SELECT
  track_id,
  CAST(row_number() OVER (PARTITION BY track_id ORDER BY jaccard DESC, similar_track_id) AS INTEGER)
    AS rank,
  similar_track_id, shared_baskets, jaccard
FROM scored
QUALIFY rank <= 10
