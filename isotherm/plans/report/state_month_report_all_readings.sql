SELECT row_number() OVER (ORDER BY state || ':' || month_text)::INTEGER AS position,
       state || ' ' || month_name AS label,
       count(*) AS pairs, sum(t * n) AS total_temp, sum(n) AS total_count,
       total_temp / if(total_count = 0, 1, total_count) AS avg_temp
FROM eligible_stations JOIN archive USING (station_id) JOIN month_names USING (month)
WHERE t IS NOT NULL AND n IS NOT NULL
GROUP BY state, month_text, month_name
