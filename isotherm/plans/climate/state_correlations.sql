WITH daily AS (
    SELECT state, month, obs_day, sum(t * n) / sum(n) AS mean_temp FROM state_readings GROUP BY ALL
), anomalies AS (
    SELECT *, mean_temp - avg(mean_temp) OVER (PARTITION BY state, month) AS anomaly FROM daily
)
SELECT a.state AS state_a, b.state AS state_b, count(*) AS shared_days,
       CASE WHEN stddev_pop(a.anomaly) >= 1e-6 AND stddev_pop(b.anomaly) >= 1e-6
            THEN corr(a.anomaly, b.anomaly) END AS correlation
FROM anomalies a JOIN anomalies b ON a.obs_day = b.obs_day AND a.state < b.state
GROUP BY a.state, b.state
HAVING count(*) >= 30
