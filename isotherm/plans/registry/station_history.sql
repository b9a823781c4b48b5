WITH days AS (
    SELECT * FROM valid_updates
    QUALIFY update_id = max(update_id) OVER (PARTITION BY station_id, wban, effective_date)
), ended AS (
    SELECT *, (
        SELECT min(later.effective_date) FROM days later
        WHERE later.station_id = d.station_id AND later.wban = d.wban
          AND later.effective_date > d.effective_date
          AND (later.change_kind = 'delete' OR later.country IS DISTINCT FROM d.country
               OR later.state IS DISTINCT FROM d.state)
    ) AS valid_to
    FROM days d WHERE change_kind = 'upsert'
)
SELECT station_id, wban, min(effective_date) AS valid_from, valid_to, country, state
FROM ended
GROUP BY ALL
