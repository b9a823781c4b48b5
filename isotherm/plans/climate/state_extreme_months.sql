WITH means AS (
    SELECT state, month, sum(t * n) / sum(n) AS mean_temp FROM state_readings GROUP BY ALL
), extremes AS (
    SELECT state, count(*)::INTEGER AS months,
           first(month ORDER BY round(mean_temp, 6) DESC, month) AS warmest_month,
           first(mean_temp ORDER BY round(mean_temp, 6) DESC, month) AS warmest_temp,
           first(month ORDER BY round(mean_temp, 6), month) AS coldest_month,
           first(mean_temp ORDER BY round(mean_temp, 6), month) AS coldest_temp,
           warmest_temp - coldest_temp AS spread
    FROM means
    GROUP BY state
)
SELECT *, row_number() OVER (ORDER BY round(spread, 6), state)::INTEGER AS position FROM extremes
