SELECT state, obs_day, count(*) AS messages, sum(n) AS total_count,
       sum(t * n) / sum(n) AS mean_temp, max(received_at) AS last_received
FROM usable_messages JOIN station_states USING (station_id)
GROUP BY ALL
