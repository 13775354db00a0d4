WITH p AS (${distinct_plays}), totals AS (
  SELECT
    user_id, count(*) AS plays, count(DISTINCT track_id) AS tracks,
    count(DISTINCT CAST(listen_time AS DATE)) AS days,
    min(listen_time) AS first_listen, max(listen_time) AS last_listen
  FROM p
  GROUP BY user_id
), days AS (
  SELECT DISTINCT user_id, CAST(listen_time AS DATE) AS day FROM p
), numbered AS (
  SELECT *, row_number() OVER (PARTITION BY user_id ORDER BY day) AS n FROM days
), streaks AS (
  SELECT a.user_id, max(b.n - a.n + 1) AS streak
  FROM numbered a JOIN numbered b ON a.user_id = b.user_id AND b.day - a.day = b.n - a.n
  GROUP BY a.user_id
), favourites AS (
  SELECT user_id, track_genre AS favourite_genre
  FROM p JOIN (${track_genres}) USING (track_id)
  GROUP BY user_id, track_genre
  QUALIFY row_number() OVER (PARTITION BY user_id ORDER BY count(*) DESC, track_genre) = 1
)
SELECT
  user_id,
  coalesce(plays, 0) AS play_count,
  coalesce(tracks, 0) AS distinct_tracks,
  CAST(coalesce(days, 0) AS INTEGER) AS active_days,
  CAST(coalesce(streak, 0) AS INTEGER) AS longest_streak,
  first_listen, last_listen, favourite_genre
FROM (SELECT DISTINCT user_id FROM users WHERE user_id IS NOT NULL)
LEFT JOIN totals USING (user_id)
LEFT JOIN streaks USING (user_id)
LEFT JOIN favourites USING (user_id)
