WITH stateless AS (
    SELECT station_id, wban FROM stations WHERE country = 'US'
    GROUP BY ALL HAVING count(*) FILTER (state <> '') = 0
), origins AS (
    SELECT * FROM placed_stations SEMI JOIN stateless USING (station_id, wban) WHERE country = 'US'
    QUALIFY row_number() OVER (PARTITION BY station_id, wban ORDER BY latitude, longitude) = 1
), proposals AS (
    SELECT a.station_id, a.wban, b.state AS proposed_state, b.station_id AS donor_id,
           round(2 * 6371000 * asin(least(1, sqrt(
               pow(sin(radians(b.latitude - a.latitude) / 2), 2)
               + cos(radians(a.latitude)) * cos(radians(b.latitude))
               * pow(sin(radians(b.longitude - a.longitude) / 2), 2)))))::BIGINT AS distance_m
    FROM origins a JOIN placed_stations b ON b.country = a.country AND b.state <> ''
    QUALIFY row_number() OVER (
        PARTITION BY a.station_id, a.wban ORDER BY distance_m, proposed_state, donor_id) = 1
)
SELECT * FROM stateless LEFT JOIN proposals USING (station_id, wban)
