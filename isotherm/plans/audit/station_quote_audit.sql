WITH as_csv AS (
    SELECT file_name, line_no,
           list_transform(
               regexp_extract_all(line || ',', '("(?:[^"]|"")*"|[^",]*),', 1),
               lambda field: if(field[1] = '"', replace(field[2:-2], '""', '"'), field)) AS f
    FROM station_lines
    WHERE regexp_full_match(line || ',', '(("([^"]|"")*"|[^",]*),){5,}')
)
SELECT file_name, line_no, f[1] AS station_id, f[4] AS country, f[5] AS state,
       job.country AS job_country, job.state AS job_state
FROM as_csv LEFT JOIN file_stations job USING (file_name, line_no)
WHERE f[1] <> 'USAF' AND (job.country IS DISTINCT FROM f[4] OR job.state IS DISTINCT FROM f[5])
