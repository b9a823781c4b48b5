SELECT station_id, file_name, obs_date, temp, obs_count,
       count(*) OVER (PARTITION BY station_id) AS lines_seen
FROM file_readings
QUALIFY row_number() OVER (PARTITION BY station_id ORDER BY file_name DESC, line_no DESC) = 1
