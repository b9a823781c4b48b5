SELECT station_id, seq, obs_date, temp, obs_count FROM last_readings
