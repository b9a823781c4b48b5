SELECT file_name, line_no, line FROM reading_lines WHERE NOT contains(line, 'STN')
UNION ALL
SELECT file_name, line_no, cut FROM station_line_fields WHERE NOT is_header
