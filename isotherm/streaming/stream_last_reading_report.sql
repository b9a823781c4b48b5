WITH latest AS (
    SELECT * FROM messages WHERE temp <> '' AND obs_count <> ''
    QUALIFY row_number() OVER (
        PARTITION BY station_id ORDER BY received_at DESC, message_id DESC) = 1
)
SELECT state || ' ' || month_name AS label, count(*) AS pairs,
       sum(t * n) / if(sum(n) = 0, 1, sum(n)) AS avg_temp
FROM eligible_stations JOIN latest USING (station_id) JOIN month_names USING (month)
WHERE t IS NOT NULL AND n IS NOT NULL
GROUP BY state, month_name
