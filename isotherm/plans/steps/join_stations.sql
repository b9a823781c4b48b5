SELECT station_id, s.wban, country, state, seq, obs_date, temp, obs_count
FROM stations s JOIN last_readings USING (station_id)
WHERE country = 'US' AND state <> ''
