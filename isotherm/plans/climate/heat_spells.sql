WITH thresholds AS (
    SELECT station_id, wban, list(t ORDER BY t)[(9 * count(*) + 9) // 10] AS threshold
    FROM daily_temps GROUP BY ALL HAVING count(*) >= 365
), hot_days AS (
    SELECT *,
           obs_day - row_number() OVER (PARTITION BY station_id, wban ORDER BY obs_day)::INTEGER
               AS spell
    FROM daily_temps JOIN thresholds USING (station_id, wban)
    WHERE t > threshold
)
SELECT station_id, wban, min(obs_day) AS start_day, max(obs_day) AS end_day,
       count(*)::INTEGER AS spell_days, max(t) AS peak_temp, threshold
FROM hot_days
GROUP BY station_id, wban, spell, threshold
HAVING count(*) >= 3
