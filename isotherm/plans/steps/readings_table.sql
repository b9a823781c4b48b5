SELECT file_name, line_no, station_id, wban, obs_date, temp, obs_count FROM file_readings
