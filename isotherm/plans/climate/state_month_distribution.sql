WITH weighed AS (
    SELECT *, sum(n) OVER (PARTITION BY state, month ORDER BY t) AS at_or_below,
           sum(n) OVER whole AS total, sum(t * n) OVER whole / sum(n) OVER whole AS centre
    FROM state_readings
    WINDOW whole AS (PARTITION BY state, month)
)
SELECT state, month, any_value(centre) AS mean_temp,
       sqrt(sum(n * pow(t - centre, 2)) / sum(n)) AS sd_temp,
       min(t) AS min_temp,
       min(t) FILTER (at_or_below >= 0.25 * total) AS q1,
       min(t) FILTER (at_or_below >= 0.5 * total) AS median_temp,
       min(t) FILTER (at_or_below >= 0.75 * total) AS q3,
       max(t) AS max_temp
FROM weighed
GROUP BY state, month
