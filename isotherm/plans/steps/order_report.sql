SELECT state, month_text AS month, avg_temp,
       row_number() OVER (ORDER BY state || ':' || month_text)::INTEGER AS position
FROM last_means
