WITH points AS (
    SELECT state, station_id, month, year, sum(t * n) / sum(n) AS mean_temp
    FROM state_readings GROUP BY ALL
), centred AS (
    SELECT *, year - avg(year) OVER series AS dx, mean_temp - avg(mean_temp) OVER series AS dy
    FROM points
    WINDOW series AS (PARTITION BY state, station_id, month)
    QUALIFY count(*) OVER series >= 2
)
SELECT state, count(DISTINCT (station_id, month)) AS series_count, count(*) AS point_count,
       sum(dx * dy) / sum(dx * dx) AS slope
FROM centred
GROUP BY state
