SELECT station_id, last.seq, last.obs_day AS last_day, max(newer.obs_day) AS newest_day,
       (newest_day - last_day)::INTEGER AS days_behind, count(*) AS newer_readings
FROM last_readings last JOIN archive newer USING (station_id)
WHERE newer.temp <> '' AND newer.obs_count <> '' AND newer.obs_day > last.obs_day
GROUP BY station_id, last.seq, last.obs_day
