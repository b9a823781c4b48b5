SELECT * FROM updated_stations
