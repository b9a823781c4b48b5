SELECT file_name, line_no, station_id, wban, country, state FROM file_stations
