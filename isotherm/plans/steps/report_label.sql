SELECT state || ' ' || month_name AS label, avg_temp FROM last_means JOIN month_names USING (month)
