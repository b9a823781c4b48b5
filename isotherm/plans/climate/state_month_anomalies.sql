WITH monthly AS (
    SELECT state, year, month, count(*) AS reading_rows, sum(t * n) / sum(n) AS mean_temp
    FROM state_readings GROUP BY ALL
), normals AS (
    SELECT state, month, sum(t * n) / sum(n) AS normal_temp FROM state_readings GROUP BY ALL
)
SELECT m.*, normal_temp, m.mean_temp - normal_temp AS anomaly,
       m.mean_temp - earlier.mean_temp AS year_change
FROM monthly m
JOIN normals USING (state, month)
LEFT JOIN monthly earlier
    ON earlier.state = m.state AND earlier.month = m.month AND earlier.year = m.year - 1
