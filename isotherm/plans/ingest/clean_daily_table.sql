SELECT station_id, wban, obs_day, seq, t AS temp, n AS obs_count, count(*) OVER copies AS versions
FROM usable
WINDOW copies AS (PARTITION BY station_id, wban, obs_day)
QUALIFY seq = max(seq) OVER copies
