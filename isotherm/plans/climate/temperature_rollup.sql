WITH regions AS (
    SELECT DISTINCT station_id, coalesce(country, '') AS country, coalesce(state, '') AS state
    FROM stations
)
SELECT (3 - grouping(country) - grouping(state) - grouping(month))::INTEGER AS depth,
       country, state, month,
       count(*) AS pairs, sum(n) AS total_count, sum(t * n) / sum(n) AS mean_temp
FROM usable JOIN regions USING (station_id)
GROUP BY ROLLUP (country, state, month)
HAVING count(*) > 0
