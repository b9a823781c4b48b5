WITH days AS (
    SELECT station_id, obs_day, sum(t * n) AS total, sum(n) AS weight FROM usable GROUP BY ALL
)
SELECT station_id, obs_day,
       sum(total) OVER last_7 / sum(weight) OVER last_7 AS mean_7,
       sum(total) OVER last_30 / sum(weight) OVER last_30 AS mean_30,
       (count(*) OVER last_30)::INTEGER AS days_30
FROM days
WINDOW last_7 AS (PARTITION BY station_id ORDER BY obs_day RANGE INTERVAL 6 DAYS PRECEDING),
       last_30 AS (PARTITION BY station_id ORDER BY obs_day RANGE INTERVAL 29 DAYS PRECEDING)
