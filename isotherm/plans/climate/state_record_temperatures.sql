SELECT state, month, day(obs_day)::INTEGER AS day_of_month,
       max(t) AS high_temp,
       first(station_id ORDER BY t DESC, year, seq) AS high_station,
       first(year ORDER BY t DESC, year, seq) AS high_year,
       min(t) AS low_temp,
       first(station_id ORDER BY t, year, seq) AS low_station,
       first(year ORDER BY t, year, seq) AS low_year
FROM state_readings
GROUP BY ALL
