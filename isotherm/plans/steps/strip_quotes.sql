SELECT file_name, line_no, replace(line, '"', '') AS line FROM station_lines
