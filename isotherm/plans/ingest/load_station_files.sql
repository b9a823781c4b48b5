SELECT station_id, wban, country, state FROM file_stations
