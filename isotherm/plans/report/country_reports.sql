SELECT country,
       row_number() OVER (
           PARTITION BY country ORDER BY state || ':' || month_text)::INTEGER AS position,
       state || ' ' || month_name AS label,
       sum(t * n) / if(sum(n) = 0, 1, sum(n)) AS avg_temp
FROM stations JOIN last_readings USING (station_id) JOIN month_names USING (month)
WHERE country <> '' AND state <> '' AND t IS NOT NULL AND n IS NOT NULL
GROUP BY country, state, month_text, month_name
