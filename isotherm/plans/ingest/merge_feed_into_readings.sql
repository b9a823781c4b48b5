WITH stored AS (
    SELECT * FROM readings WHERE temp <> '' AND obs_count <> ''
    QUALIFY row_number() OVER (PARTITION BY station_id, wban, obs_date ORDER BY seq DESC) = 1
), sent AS (
    SELECT * FROM reading_feed WHERE temp <> '' AND obs_count <> ''
    QUALIFY row_number() OVER (
        PARTITION BY station_id, wban, obs_date ORDER BY received_at DESC, message_id DESC) = 1
)
SELECT station_id, wban, obs_date,
       coalesce(sent.temp, stored.temp) AS temp,
       coalesce(sent.obs_count, stored.obs_count) AS obs_count,
       CASE WHEN message_id IS NULL THEN 'kept'
            WHEN seq IS NULL THEN 'inserted'
            ELSE 'updated' END AS origin
FROM stored FULL JOIN sent USING (station_id, wban, obs_date)
