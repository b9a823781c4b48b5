SELECT station_id, wban, obs_date, count(*) AS copies,
       count(DISTINCT [temp, obs_count]) AS variants,
       min(seq) AS first_seq, max(seq) AS last_seq,
       first(temp ORDER BY seq) AS first_temp, last(temp ORDER BY seq) AS last_temp
FROM readings
GROUP BY ALL
HAVING count(*) >= 2
