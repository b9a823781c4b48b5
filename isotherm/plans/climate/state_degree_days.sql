WITH daily AS (
    SELECT state, year, month, obs_day, sum(t * n) / sum(n) AS mean_temp
    FROM state_readings GROUP BY ALL
), monthly AS (
    SELECT state, year, month, count(*)::INTEGER AS days_covered,
           sum(greatest(0, 65 - mean_temp)) AS heating, sum(greatest(0, mean_temp - 65)) AS cooling
    FROM daily GROUP BY ALL
)
SELECT *, sum(heating) OVER so_far AS heating_ytd, sum(cooling) OVER so_far AS cooling_ytd
FROM monthly
WINDOW so_far AS (PARTITION BY state, year ORDER BY month)
