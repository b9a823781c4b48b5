SELECT station_id, state, seq, temp, obs_count, if(t IS NULL, 'temp', 'obs_count') AS reason
FROM last_pairs
WHERE t IS NULL OR n IS NULL
