SELECT message_id, station_id, obs_day, t AS temp,
       max(t) OVER (
           PARTITION BY station_id, month ORDER BY source = 'feed', received_at, message_id
           ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING) AS previous_high
FROM usable_rows
WHERE source IN ('archive', 'feed')
QUALIFY source = 'feed' AND t > previous_high
