WITH means AS (
    SELECT state, month, station_id, sum(t * n) / sum(n) AS mean_temp
    FROM state_readings GROUP BY ALL
), sides AS (
    SELECT *, 'warmest' AS side, -round(mean_temp, 6) AS standing FROM means
    UNION ALL
    SELECT *, 'coldest', round(mean_temp, 6) FROM means
)
SELECT state, month, side,
       row_number() OVER (
           PARTITION BY state, month, side ORDER BY standing, station_id)::INTEGER AS position,
       station_id, mean_temp
FROM sides
QUALIFY position <= 3
