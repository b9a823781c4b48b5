WITH classed AS (
    SELECT station_id,
           CASE WHEN coalesce(temp, '') = '' OR coalesce(obs_count, '') = '' THEN 'missing'
                WHEN t IS NULL OR n IS NULL THEN 'not_numeric'
                WHEN t NOT BETWEEN -150 AND 150 THEN 'bad_temp'
                WHEN NOT (isfinite(n) AND n > 0) THEN 'bad_count'
                WHEN obs_day IS NULL THEN 'bad_date'
                ELSE 'usable' END AS kind
    FROM archive
)
SELECT station_id, count(*) AS reading_rows,
       count(*) FILTER (kind = 'missing') AS missing,
       count(*) FILTER (kind = 'not_numeric') AS not_numeric,
       count(*) FILTER (kind = 'bad_temp') AS bad_temp,
       count(*) FILTER (kind = 'bad_count') AS bad_count,
       count(*) FILTER (kind = 'bad_date') AS bad_date,
       count(*) FILTER (kind = 'usable') AS usable
FROM classed
GROUP BY station_id
