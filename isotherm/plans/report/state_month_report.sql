SELECT row_number() OVER (ORDER BY state || ':' || month_text)::INTEGER AS position,
       state || ' ' || month_name AS label, avg_temp
FROM last_means JOIN month_names USING (month)
