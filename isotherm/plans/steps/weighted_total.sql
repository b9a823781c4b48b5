SELECT seq, t AS temp, n AS obs_count, t * n AS weighted_total
FROM archive
WHERE t IS NOT NULL AND n IS NOT NULL
