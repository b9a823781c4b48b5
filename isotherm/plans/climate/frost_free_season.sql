SELECT station_id, wban, year(obs_day)::INTEGER AS year, count(*)::INTEGER AS days_reported,
       max(obs_day) FILTER (t <= 32 AND month(obs_day) < 7) AS last_freeze,
       min(obs_day) FILTER (t <= 32 AND month(obs_day) >= 7) AS first_freeze,
       (first_freeze - last_freeze - 1)::INTEGER AS free_days
FROM daily_temps
GROUP BY station_id, wban, year(obs_day)
HAVING count(*) >= 300
