SELECT state, month_text AS month, pairs AS reading_rows, total_temp, total_count FROM last_means
