WITH marked AS (
    SELECT *, (lag(t) OVER days = t AND lag(obs_day) OVER days = obs_day - 1) IS NOT TRUE AS starts
    FROM daily_temps
    WINDOW days AS (PARTITION BY station_id, wban ORDER BY obs_day)
), numbered AS (
    SELECT *, sum(starts::INTEGER) OVER (PARTITION BY station_id, wban ORDER BY obs_day) AS run
    FROM marked
)
SELECT station_id, wban, min(obs_day) AS start_day, max(obs_day) AS end_day,
       count(*)::INTEGER AS run_days, any_value(t) AS temp
FROM numbered
GROUP BY station_id, wban, run
HAVING count(*) >= 4
