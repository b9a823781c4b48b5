WITH winners AS (
    SELECT * FROM usable_rows WHERE source IN ('archive', 'feed')
    QUALIFY row_number() OVER (
        PARTITION BY station_id, wban, obs_day
        ORDER BY source = 'feed' DESC, received_at DESC, message_id DESC, seq DESC) = 1
)
SELECT state, year, month, count(*) AS site_days, sum(n) AS total_count,
       sum(t * n) / sum(n) AS mean_temp
FROM winners JOIN station_states USING (station_id)
GROUP BY ALL
