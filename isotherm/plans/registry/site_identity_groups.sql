WITH RECURSIVE sites AS (
    SELECT *, row_number() OVER (ORDER BY station_id, wban) AS site
    FROM (SELECT DISTINCT station_id, wban FROM stations)
), links AS (
    SELECT a.site, b.site AS other
    FROM sites a JOIN sites b USING (station_id) WHERE station_id NOT IN ('', '999999')
    UNION
    SELECT a.site, b.site FROM sites a JOIN sites b USING (wban) WHERE wban NOT IN ('', '99999')
), reachable AS (
    SELECT site, site AS other FROM sites
    UNION
    SELECT r.site, l.other FROM reachable r JOIN links l ON l.site = r.other
), grouped AS (
    SELECT site, min(other) AS first_site, count(*) AS group_size FROM reachable GROUP BY site
)
SELECT s.station_id, s.wban, f.station_id AS group_station_id, f.wban AS group_wban, group_size
FROM sites s JOIN grouped g USING (site) JOIN sites f ON f.site = g.first_site
