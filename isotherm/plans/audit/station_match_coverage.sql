SELECT station_id,
       count(*) FILTER (is_reading) AS reading_rows,
       count(*) FILTER (NOT is_reading) AS listings,
       count(*) FILTER (is_eligible) AS eligible_listings,
       CASE WHEN listings = 0 THEN 'unlisted'
            WHEN reading_rows = 0 THEN 'silent'
            WHEN eligible_listings = 0 THEN 'ineligible'
            ELSE 'matched' END AS status
FROM (
    SELECT station_id, true AS is_reading, false AS is_eligible FROM readings
    UNION ALL
    SELECT station_id, false, country = 'US' AND state <> '' FROM stations
)
GROUP BY station_id
