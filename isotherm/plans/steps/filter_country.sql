SELECT station_id, wban, country, state FROM stations WHERE country = 'US'
