WITH medians AS (
    SELECT station_id, month, median(t) AS median_temp
    FROM usable GROUP BY ALL HAVING count(*) >= 10
), mads AS (
    SELECT station_id, month, median_temp, median(abs(t - median_temp)) AS mad
    FROM usable JOIN medians USING (station_id, month) GROUP BY ALL
)
SELECT seq, station_id, month, t AS temp, median_temp, mad
FROM usable JOIN mads USING (station_id, month)
WHERE mad > 0 AND abs(t - median_temp) - 6 * mad > 1e-6
