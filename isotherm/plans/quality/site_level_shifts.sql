WITH departures AS (
    SELECT *, t - avg(t) OVER (
        PARTITION BY state, obs_day
        ROWS BETWEEN UNBOUNDED PRECEDING AND UNBOUNDED FOLLOWING EXCLUDE CURRENT ROW) AS departure
    FROM daily_temps JOIN station_states USING (station_id)
), splits AS (
    SELECT *, count(*) OVER earlier AS m, count(*) OVER later AS n,
           avg(departure) OVER later - avg(departure) OVER earlier AS shift
    FROM departures
    WHERE departure IS NOT NULL
    WINDOW earlier AS (PARTITION BY state, station_id, wban ORDER BY obs_day
                       ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING),
           later AS (PARTITION BY state, station_id, wban ORDER BY obs_day
                     ROWS BETWEEN CURRENT ROW AND UNBOUNDED FOLLOWING)
)
SELECT state, station_id, wban, obs_day AS shift_day, shift,
       shift * shift * m * n / (m + n) AS score
FROM splits
WHERE m >= 60 AND n >= 60 AND m + n >= 365
QUALIFY row_number() OVER (
    PARTITION BY state, station_id, wban ORDER BY round(score, 6) DESC, obs_day) = 1
