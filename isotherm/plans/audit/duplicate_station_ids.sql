WITH listed AS (
    SELECT station_id, count(*) AS listings, count(DISTINCT wban) AS wbans,
           string_agg(DISTINCT state, ',' ORDER BY state) AS states
    FROM stations WHERE country = 'US' AND state <> ''
    GROUP BY station_id
)
SELECT *,
       (listings - 1) * (SELECT count(*) FROM readings r WHERE r.station_id = listed.station_id)
           AS extra_pairs
FROM listed
WHERE listings >= 2
