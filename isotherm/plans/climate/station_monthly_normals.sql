WITH covered AS (
    SELECT station_id, year, month, sum(t * n) / sum(n) AS mean_temp
    FROM usable GROUP BY ALL HAVING count(DISTINCT obs_day) >= 20
)
SELECT station_id, month, count(*)::INTEGER AS years, avg(mean_temp) AS normal_temp,
       min(mean_temp) AS lowest_mean, max(mean_temp) AS highest_mean
FROM covered
GROUP BY ALL
