WITH old AS (
    SELECT state, month, pairs, avg_temp FROM last_means WHERE month IS NOT NULL
), new AS (
    SELECT state, month, count(*) AS pairs, sum(t * n) / if(sum(n) = 0, 1, sum(n)) AS avg_temp
    FROM updated_stations JOIN last_readings USING (station_id)
    WHERE country = 'US' AND state <> '' AND t IS NOT NULL AND n IS NOT NULL AND month IS NOT NULL
    GROUP BY ALL
)
SELECT state, month, coalesce(old.pairs, 0) AS pairs_before, coalesce(new.pairs, 0) AS pairs_after,
       old.avg_temp AS avg_before, new.avg_temp AS avg_after
FROM old FULL JOIN new USING (state, month)
