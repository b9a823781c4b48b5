SELECT seq, obs_date, substr(obs_date, 5, 2) AS month FROM readings
