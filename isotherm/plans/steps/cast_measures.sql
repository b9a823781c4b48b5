SELECT station_id, s.wban, country, state, seq, obs_date, t AS temp, n AS obs_count
FROM stations s JOIN last_readings USING (station_id)
WHERE country = 'US' AND state <> '' AND t IS NOT NULL AND n IS NOT NULL
