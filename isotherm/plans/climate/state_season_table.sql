WITH seasonal AS (
    SELECT *, year + (month = 12)::INTEGER AS season_year, month % 12 // 3 AS season
    FROM state_readings
)
SELECT state, season_year,
       sum(t * n) FILTER (season = 0) / sum(n) FILTER (season = 0) AS winter,
       sum(t * n) FILTER (season = 1) / sum(n) FILTER (season = 1) AS spring,
       sum(t * n) FILTER (season = 2) / sum(n) FILTER (season = 2) AS summer,
       sum(t * n) FILTER (season = 3) / sum(n) FILTER (season = 3) AS autumn,
       sum(t * n) / sum(n) AS whole_year
FROM seasonal
GROUP BY state, season_year
