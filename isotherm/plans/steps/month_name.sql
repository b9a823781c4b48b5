SELECT state, month_text AS month, avg_temp, month_name
FROM last_means JOIN month_names USING (month)
