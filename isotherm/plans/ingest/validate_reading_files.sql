SELECT file_name,
       CASE WHEN is_header THEN 'header'
            WHEN field_count < 5 THEN 'too_few_fields'
            WHEN length(obs_date) < 6 THEN 'short_date'
            WHEN t IS NULL OR n IS NULL THEN 'bad_number'
            WHEN month IS NULL THEN 'bad_month'
            ELSE 'ok' END AS verdict,
       count(*) AS line_count, min(line_no) AS first_line_no
FROM typed
WHERE source = 'file'
GROUP BY ALL
