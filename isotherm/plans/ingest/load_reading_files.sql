SELECT file_name, row_number() OVER (PARTITION BY file_name ORDER BY line_no) AS position,
       station_id, wban, obs_date, temp, obs_count
FROM file_readings
