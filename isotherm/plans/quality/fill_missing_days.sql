WITH gaps AS (
    SELECT *, lead(t) OVER days AS next_t, lead(obs_day) OVER days - obs_day - 1 AS gap
    FROM daily_temps
    WINDOW days AS (PARTITION BY station_id, wban ORDER BY obs_day)
)
SELECT station_id, wban, obs_day + k::INTEGER AS obs_day,
       t + (next_t - t) * k / (gap + 1) AS temp, gap::INTEGER AS gap_days
FROM (SELECT *, unnest(generate_series(1, gap)) AS k FROM gaps WHERE gap BETWEEN 1 AND 7)
