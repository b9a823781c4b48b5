WITH parts AS (
    SELECT state, month, station_id, sum(t * n) AS total, sum(n) AS weight
    FROM last_pairs WHERE t IS NOT NULL AND n IS NOT NULL GROUP BY ALL
), left_out AS (
    SELECT state, month, avg_temp,
           sum(total) OVER others
               / if(sum(weight) OVER others = 0, 1, sum(weight) OVER others) AS mean
    FROM parts JOIN last_means USING (state, month)
    WINDOW others AS (PARTITION BY state, month
                      ROWS BETWEEN UNBOUNDED PRECEDING AND UNBOUNDED FOLLOWING EXCLUDE CURRENT ROW)
), centred AS (
    SELECT *, mean - avg(mean) OVER (PARTITION BY state, month) AS deviation FROM left_out
)
SELECT state, month, count(*) AS stations, avg_temp,
       sqrt((count(*) - 1) * avg(deviation * deviation)) AS standard_error,
       min(mean) AS lowest_without_one, max(mean) AS highest_without_one
FROM centred
GROUP BY state, month, avg_temp
