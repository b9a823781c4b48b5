SELECT row_number() OVER (ORDER BY state || ':' || month_text)::INTEGER AS position,
       state || ' ' || month_name AS label,
       sum(t * n) / if(sum(n) = 0, 1, sum(n)) AS avg_temp
FROM eligible_file_stations
JOIN last_closed_year_readings USING (station_id)
JOIN month_names USING (month)
WHERE t IS NOT NULL AND n IS NOT NULL
GROUP BY state, month_text, month_name
