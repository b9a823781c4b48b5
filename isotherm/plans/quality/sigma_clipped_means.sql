WITH RECURSIVE remaining AS (
    SELECT 0 AS passes, state, month, t, n
    FROM archive JOIN station_states USING (station_id)
    WHERE obs_day IS NOT NULL AND isfinite(t) AND isfinite(n) AND n > 0
    UNION ALL
    SELECT passes + 1, state, month, t, n
    FROM (
        SELECT *, gap > 3 * sqrt(sum(n * gap * gap) OVER whole / sum(n) OVER whole) + 1e-6 AS far
        FROM (
            SELECT *, abs(t - sum(t * n) OVER part / sum(n) OVER part) AS gap
            FROM remaining WINDOW part AS (PARTITION BY state, month)
        )
        WINDOW whole AS (PARTITION BY state, month)
    )
    QUALIFY NOT far AND bool_or(far) OVER (PARTITION BY state, month)
), after_each_pass AS (
    SELECT state, month, passes, count(*) AS size, sum(t * n) / sum(n) AS mean
    FROM remaining GROUP BY ALL
)
SELECT state, month, min(size) AS kept, max(size) - min(size) AS removed, max(passes) AS rounds,
       arg_max(mean, passes) AS mean_temp
FROM after_each_pass
GROUP BY ALL
