WITH counts AS (SELECT station_id, count(*) AS reading_rows FROM readings GROUP BY ALL),
listed AS (
    SELECT DISTINCT station_id AS listed_id,
           station_id IN (SELECT station_id FROM counts) AS reports
    FROM stations
)
SELECT station_id, reading_rows, count(*) AS candidates,
       first(listed_id ORDER BY reports, listed_id) AS proposed_id,
       bool_and(reports) AS proposed_has_readings
FROM counts
ANTI JOIN stations USING (station_id)
JOIN listed ON ltrim(listed_id, '0') = ltrim(station_id, '0')
GROUP BY station_id, reading_rows
