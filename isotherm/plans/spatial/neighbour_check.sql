SELECT own.station_id, own.wban, own.obs_day, own.t AS temp,
       count(*)::INTEGER AS neighbours, median(other.t) AS neighbour_median
FROM daily_temps own
JOIN ranked_neighbours USING (station_id, wban)
JOIN daily_temps other
    ON other.station_id = neighbour_id AND other.wban = neighbour_wban
    AND other.obs_day = own.obs_day
WHERE position <= 10
GROUP BY own.station_id, own.wban, own.obs_day, own.t
HAVING neighbours >= 2 AND abs(own.t - neighbour_median) > 20.000001
