WITH signs AS (
    SELECT station_id, wban, received_at AS silent_from,
           lead(received_at) OVER (PARTITION BY station_id, wban ORDER BY received_at) AS resumed_at
    FROM (SELECT DISTINCT station_id, wban, received_at FROM reading_feed)
)
SELECT *,
       (epoch_us(coalesce(resumed_at, max(silent_from) OVER ())) - epoch_us(silent_from)) / 3.6e9
           AS silent_hours
FROM signs
QUALIFY silent_hours > 72
