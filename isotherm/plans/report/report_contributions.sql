WITH parts AS (
    SELECT state, month, station_id, seq, t AS temp, count(*) AS listings, count(*) * n AS weight
    FROM last_pairs
    WHERE t IS NOT NULL AND n IS NOT NULL AND month IS NOT NULL
    GROUP BY state, month, station_id, seq, t, n
)
SELECT *, weight * temp AS weighted_total,
       weight / nullif(sum(weight) OVER (PARTITION BY state, month), 0) AS weight_share
FROM parts
