WITH terms AS (
    SELECT station_id, t, n, cos(2 * pi() * dayofyear(obs_day) / 365.25) AS c,
           sin(2 * pi() * dayofyear(obs_day) / 365.25) AS s
    FROM usable
    QUALIFY count(DISTINCT month) OVER (PARTITION BY station_id) = 12
), centred AS (
    SELECT *, t - sum(t * n) OVER station / sum(n) OVER station AS dt,
           c - sum(c * n) OVER station / sum(n) OVER station AS dc,
           s - sum(s * n) OVER station / sum(n) OVER station AS ds
    FROM terms
    WINDOW station AS (PARTITION BY station_id)
), fits AS (
    SELECT station_id, sum(n * dc * dc) AS cc, sum(n * dc * ds) AS cs, sum(n * ds * ds) AS ss,
           sum(n * dc * dt) AS ct, sum(n * ds * dt) AS st,
           (ct * ss - st * cs) / (cc * ss - cs * cs) AS cos_coef,
           (st * cc - ct * cs) / (cc * ss - cs * cs) AS sin_coef
    FROM centred
    GROUP BY station_id
)
SELECT station_id, count(*) AS reading_rows,
       weighted_avg(t - cos_coef * c - sin_coef * s, n) AS base_temp, cos_coef, sin_coef,
       sqrt(weighted_avg(pow(dt - cos_coef * dc - sin_coef * ds, 2), n)) AS rmse
FROM centred JOIN fits USING (station_id)
GROUP BY station_id, cos_coef, sin_coef
