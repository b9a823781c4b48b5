WITH sides AS (
    SELECT *, obs_day - lag(obs_day) OVER days AS apart, lag(t) OVER days AS previous,
           median(t) OVER (days ROWS BETWEEN 3 PRECEDING AND 1 PRECEDING) AS earlier,
           median(t) OVER (days ROWS BETWEEN CURRENT ROW AND 2 FOLLOWING) AS later
    FROM daily_temps
    WINDOW days AS (PARTITION BY station_id, wban ORDER BY obs_day)
), jumps AS (
    SELECT station_id, wban, obs_day AS start_day, earlier, later,
           CASE WHEN apart IS NULL OR apart > 14 THEN 'silence'
                WHEN least(abs(t - previous) - abs(t * 1.8 + 32 - previous),
                           abs(later - earlier) - abs(later * 1.8 + 32 - earlier)) > 15.000001
                THEN 'down'
                WHEN least(abs(t - previous) - abs(previous * 1.8 + 32 - t),
                           abs(later - earlier) - abs(earlier * 1.8 + 32 - later)) > 15.000001
                THEN 'up'
           END AS opening
    FROM sides
), runs AS (
    SELECT *, lead(opening, 1, 'silence') OVER site AS closing,
           if(opening = 'down', earlier, lead(later) OVER site) AS outside
    FROM jumps WHERE opening IS NOT NULL
    WINDOW site AS (PARTITION BY station_id, wban ORDER BY start_day)
)
SELECT d.station_id, d.wban, start_day, max(obs_day) AS end_day,
       count(*)::INTEGER AS run_days, avg(t) AS reported_mean, avg(t * 1.8 + 32) AS converted_mean
FROM daily_temps d
ASOF JOIN runs r ON d.station_id = r.station_id AND d.wban = r.wban AND obs_day >= start_day
GROUP BY d.station_id, d.wban, start_day, opening, closing, outside
HAVING count(*) >= 3 AND max(t) <= 50 AND (
    opening = 'down' AND closing = 'up'
    OR opening || ' to ' || closing IN ('down to silence', 'silence to up')
       AND abs(reported_mean - outside) - abs(converted_mean - outside) > 15.000001)
