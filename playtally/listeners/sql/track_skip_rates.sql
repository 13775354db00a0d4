SELECT
  track_id,
  count(*) AS judged_plays,
  count(*) FILTER (2 * until_us < length_us) AS skipped_plays,
  skipped_plays / judged_plays AS skip_rate,
  avg(least(until_us / length_us, 1)) AS mean_heard
FROM (${neighbouring_plays})
JOIN (
  SELECT track_id, CAST(max(duration_ms) AS HUGEINT) * 1000 AS length_us FROM songs GROUP BY ALL
) USING (track_id)
WHERE length_us > 0 AND until_us <= 1800000000
GROUP BY track_id
