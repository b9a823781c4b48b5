SELECT file_name, line_no, cut AS line FROM file_stations
