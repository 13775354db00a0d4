-- The listed tracks that each user played, before the cutoff and from it on.
SELECT DISTINCT user_id, track_id, listen_time < TIMESTAMP '2025-04-07' AS before_cutoff
FROM (${distinct_plays})
WHERE track_id IN (SELECT track_id FROM songs)
