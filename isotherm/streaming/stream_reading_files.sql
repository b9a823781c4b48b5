SELECT state, month, count(*) AS pairs, sum(t * n) / if(sum(n) = 0, 1, sum(n)) AS avg_temp
FROM eligible_file_stations JOIN file_readings USING (station_id)
WHERE t IS NOT NULL AND n IS NOT NULL AND month IS NOT NULL
GROUP BY ALL
