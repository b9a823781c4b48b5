WITH distances AS (
    SELECT station_id, wban, north::INTEGER AS north, east::INTEGER AS east,
           round(2 * 6371000 * asin(least(1, sqrt(
               pow(sin(radians(north - latitude) / 2), 2)
               + cos(radians(latitude)) * cos(radians(north))
               * pow(sin(radians(east - longitude) / 2), 2))))) / 1000 AS km
    FROM site_positions, range(-89, 90) AS rows(north), range(-180, 180) AS columns(east)
    WHERE abs(north - latitude) < 2
)
SELECT north AS latitude, east AS longitude, obs_day, count(*) AS sites, min(km) AS nearest_km,
       sum(t / pow(greatest(km, 1), 2)) / sum(1 / pow(greatest(km, 1), 2)) AS temp
FROM distances JOIN daily_temps USING (station_id, wban)
WHERE km <= 150
GROUP BY ALL
