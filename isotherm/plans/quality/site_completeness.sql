WITH days AS (
    SELECT *, lead(obs_day) OVER (PARTITION BY station_id, wban ORDER BY obs_day) - obs_day - 1
                  AS gap
    FROM daily_temps
)
SELECT station_id, wban, min(obs_day) AS first_day, max(obs_day) AS last_day,
       count(*) AS days_reported, days_reported / (last_day - first_day + 1) AS completeness,
       count(*) FILTER (gap > 0) AS gaps, coalesce(max(gap), 0)::INTEGER AS longest_gap,
       first(obs_day + 1 ORDER BY gap DESC, obs_day) FILTER (gap > 0) AS longest_gap_start
FROM days
GROUP BY station_id, wban
