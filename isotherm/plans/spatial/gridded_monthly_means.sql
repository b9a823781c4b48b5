WITH us_sites AS (
    SELECT station_id, wban, floor(latitude) AS south, floor(longitude) AS west
    FROM placed_stations WHERE country = 'US'
    QUALIFY row_number() OVER (PARTITION BY station_id, wban ORDER BY latitude, longitude) = 1
), site_means AS (
    SELECT station_id, wban, south, west, year, month, sum(t * n) / sum(n) AS mean_temp
    FROM usable JOIN us_sites USING (station_id, wban) GROUP BY ALL
), cell_means AS (
    SELECT south, west, year, month, avg(mean_temp) AS mean_temp, cos(radians(south + 0.5)) AS area
    FROM site_means GROUP BY ALL
), by_site AS (
    SELECT year, month, count(*) AS sites, avg(mean_temp) AS site_mean FROM site_means GROUP BY ALL
), by_area AS (
    SELECT year, month, count(*) AS cells, sum(mean_temp * area) / sum(area) AS area_mean
    FROM cell_means GROUP BY ALL
)
SELECT year, month, sites, cells, site_mean, area_mean FROM by_site JOIN by_area USING (year, month)
