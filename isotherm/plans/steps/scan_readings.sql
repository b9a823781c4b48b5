SELECT file_name, row_number() OVER (PARTITION BY file_name ORDER BY line_no) AS position, line
FROM reading_lines
