SELECT station_id, wban, position, neighbour_id, neighbour_wban, distance_km
FROM ranked_neighbours
WHERE position <= 5
