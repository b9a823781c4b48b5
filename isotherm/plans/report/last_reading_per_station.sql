SELECT station_id, seq, wban, obs_date, substr(obs_date, 5, 2) AS month, temp, obs_count,
       count(*) OVER (PARTITION BY station_id) - 1 AS overwritten
FROM readings
WHERE temp <> '' AND obs_count <> ''
QUALIFY seq = max(seq) OVER (PARTITION BY station_id)
