WITH marked AS (
    SELECT *, seq = max(seq) OVER (PARTITION BY station_id) AS is_last FROM state_readings
)
SELECT state, month, count(*) AS all_readings, sum(t * n) / sum(n) AS all_mean,
       count(*) FILTER (is_last) AS last_readings,
       sum(t * n) FILTER (is_last) / sum(n) FILTER (is_last) AS last_mean,
       last_mean - all_mean AS bias
FROM marked
GROUP BY state, month
