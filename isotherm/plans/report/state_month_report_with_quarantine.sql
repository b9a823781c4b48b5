WITH last_lines AS (
    SELECT * FROM file_readings
    QUALIFY row_number() OVER (PARTITION BY station_id ORDER BY file_name DESC, line_no DESC) = 1
)
SELECT state || ' ' || month_name AS label, sum(t * n) / if(sum(n) = 0, 1, sum(n)) AS avg_temp
FROM eligible_file_stations JOIN last_lines USING (station_id) JOIN month_names USING (month)
WHERE t IS NOT NULL AND n IS NOT NULL
GROUP BY state, month_name
