-- The genre KPIs of the relation `joined`, for each value of its column `part`.
WITH winners AS (
  SELECT part, track_genre, track_id AS winner
  FROM joined
  GROUP BY part, track_genre, track_id
  QUALIFY row_number() OVER (PARTITION BY part, track_genre ORDER BY count(*) DESC, track_id) = 1
)
SELECT
  part,
  track_genre,
  count(id) AS listen_count,
  avg(duration_ms) AS average_track_duration,
  CAST(coalesce(sum(popularity), 0) AS BIGINT) AS popularity_index,
  min(winner) AS most_popular_track
FROM joined JOIN winners USING (part, track_genre)
GROUP BY part, track_genre
