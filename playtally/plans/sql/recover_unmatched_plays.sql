WITH judged AS (
  SELECT
    *,
    EXISTS (FROM songs s WHERE s.track_id = p.track_id) AS had_track,
    EXISTS (FROM users u WHERE u.user_id = p.user_id) AS had_user,
    EXISTS (FROM (${song_records}) s WHERE s.track_id = p.track_id) AS has_track,
    EXISTS (FROM (${user_records}) u WHERE u.user_id = p.user_id) AS has_user
  FROM plays p
  WHERE user_id IS NOT NULL AND track_id IS NOT NULL
)
SELECT
  user_id, track_id, listen_time, source_file, landed_at,
  CASE WHEN had_track THEN 'user' WHEN had_user THEN 'track' ELSE 'both' END AS missing_before,
  CASE
    WHEN has_track AND has_user THEN NULL
    WHEN has_track THEN 'user'
    WHEN has_user THEN 'track'
    ELSE 'both'
  END AS missing_after,
  has_track AND has_user AS recovered
FROM judged
WHERE NOT (had_track AND had_user)
