SELECT state, month_text AS month, avg_temp FROM last_means
