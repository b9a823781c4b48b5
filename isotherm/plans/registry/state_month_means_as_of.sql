WITH decided AS (
    SELECT seq, month, t, n, change_kind, country, state
    FROM usable JOIN valid_updates USING (station_id, wban)
    WHERE effective_date <= obs_day
    QUALIFY row_number() OVER (PARTITION BY seq ORDER BY effective_date DESC, update_id DESC) = 1
), placed AS (
    SELECT seq, month, t, n, country, state FROM decided WHERE change_kind = 'upsert'
    UNION
    SELECT seq, month, t, n, country, state
    FROM usable JOIN stations USING (station_id, wban)
    WHERE seq NOT IN (SELECT seq FROM decided)
)
SELECT state, month, count(*) AS reading_rows, sum(t * n) / sum(n) AS mean_temp
FROM placed
WHERE country = 'US' AND state <> ''
GROUP BY ALL
