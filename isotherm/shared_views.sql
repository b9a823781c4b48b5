WITH
-- Reading lines cut into fields. Trailing white space makes no field, and leading does.
reading_line_fields AS NOT MATERIALIZED (
    SELECT file_name, line_no, contains(line, 'STN') AS is_header, len(f) AS field_count,
           f[1] AS station_id, f[2] AS wban, f[3] AS obs_date, f[4] AS temp, f[5] AS obs_count
    FROM (
        SELECT *, regexp_split_to_array(regexp_replace(line, '[\s\v]+$', ''), '[\s\v]+') AS f
        FROM reading_lines
    )
),

-- Readings of every source, with temp and obs_count as the numbers t and n, and obs_date as
-- obs_day. Numbers follow Java's decimal syntax; DuckDB cannot read hexadecimal ones.
typed AS NOT MATERIALIZED (
    SELECT * EXCLUDE (numbers), numbers[1] AS t, numbers[2] AS n,
           substr(obs_date, 5, 2) AS month_text,
           CASE WHEN regexp_full_match(month_text, '0[1-9]|1[0-2]')
                THEN TRY_CAST(month_text AS INTEGER) END AS month,
           CASE WHEN regexp_full_match(obs_date, '[0-9]{8}') AND obs_date >= '0001'
                THEN try_strptime(obs_date, '%Y%m%d')::DATE END AS obs_day
    FROM (
        SELECT *, list_transform([temp, obs_count], lambda measure: TRY_CAST(
            regexp_replace(regexp_extract(measure,
                '^[\x00- ]*([+-]?(NaN|Infinity|(\d+\.?\d*|\.\d+)([eE][+-]?\d+)?[fFdD]?))[\x00- ]*$',
                1), '[fFdD]$', '') AS DOUBLE)) AS numbers
        FROM (
            SELECT 'archive' AS source, * FROM readings
            UNION ALL BY NAME SELECT DISTINCT 'feed' AS source, * FROM reading_feed
            UNION ALL BY NAME SELECT 'file' AS source, * FROM reading_line_fields
        )
    )
),
archive AS NOT MATERIALIZED (SELECT * FROM typed WHERE source = 'archive'),
messages AS NOT MATERIALIZED (SELECT * FROM typed WHERE source = 'feed'),
file_readings AS NOT MATERIALIZED (
    SELECT * FROM typed
    WHERE source = 'file' AND NOT is_header AND field_count >= 5 AND length(obs_date) >= 6
),

-- Station lines cut at their first tab and then at every comma.
station_line_fields AS (
    SELECT file_name, line_no, cut, contains(cut, 'USAF') AS is_header, len(f) < 5 AS is_short,
           replace(f[1], '"', '') AS station_id, replace(f[2], '"', '') AS wban,
           replace(f[4], '"', '') AS country, replace(f[5], '"', '') AS state
    FROM (
        SELECT *, split_part(line, chr(9), 1) AS cut, string_split(rtrim(cut, ','), ',') AS f
        FROM station_lines
    )
),
file_stations AS (SELECT * FROM station_line_fields WHERE NOT is_header AND NOT is_short),
eligible_file_stations AS (
    SELECT station_id, state FROM file_stations WHERE country = 'US' AND state <> ''
),
last_closed_year_readings AS (
    SELECT * FROM file_readings
    WHERE file_name IN ('2006.txt', '2007.txt', '2008.txt', '2009.txt')
    QUALIFY row_number() OVER (PARTITION BY station_id ORDER BY file_name DESC, line_no DESC) = 1
),

-- The last-reading report, step by step.
month_names AS (
    SELECT month::INTEGER AS month, monthname(make_date(2000, month, 1)) AS month_name
    FROM range(1, 13) AS months(month)
),
eligible_stations AS (SELECT station_id, state FROM stations WHERE country = 'US' AND state <> ''),
last_readings AS (
    SELECT * FROM archive WHERE temp <> '' AND obs_count <> ''
    QUALIFY row_number() OVER (PARTITION BY station_id ORDER BY seq DESC) = 1
),
last_pairs AS (SELECT * FROM eligible_stations JOIN last_readings USING (station_id)),
last_means AS (
    SELECT state, month_text, month, count(*) AS pairs,
           sum(t * n) AS total_temp, sum(n) AS total_count,
           total_temp / if(total_count = 0, 1, total_count) AS avg_temp
    FROM last_pairs WHERE t IS NOT NULL AND n IS NOT NULL
    GROUP BY state, month_text, month
),

-- Usable readings and messages: a real date, a plausible temperature and a positive count.
usable_rows AS NOT MATERIALIZED (
    SELECT source, seq, message_id, received_at, station_id, wban,
           obs_day, year(obs_day)::INTEGER AS year, month, t, n
    FROM typed WHERE obs_day IS NOT NULL AND t BETWEEN -150 AND 150 AND isfinite(n) AND n > 0
),
usable AS (SELECT * FROM usable_rows WHERE source = 'archive'),
usable_messages AS (SELECT * FROM usable_rows WHERE source = 'feed'),
station_states AS (SELECT DISTINCT * FROM eligible_stations),
state_readings AS (SELECT * FROM usable JOIN station_states USING (station_id)),
daily_temps AS (SELECT station_id, wban, obs_day, arg_max(t, seq) AS t FROM usable GROUP BY ALL),

-- The station list with its pending updates applied.
valid_updates AS (SELECT * FROM station_updates WHERE change_kind IN ('upsert', 'delete')),
updated_stations AS (
    SELECT *, NULL::BIGINT AS update_id
    FROM stations ANTI JOIN valid_updates USING (station_id, wban)
    UNION ALL BY NAME
    SELECT * EXCLUDE (effective_date, change_kind) FROM valid_updates
    QUALIFY change_kind = 'upsert' AND row_number() OVER (
        PARTITION BY station_id, wban ORDER BY effective_date DESC, update_id DESC) = 1
),

-- Where sites lie, and the others of each ranked by great-circle distance.
placed_stations AS (
    SELECT * FROM stations
    WHERE isfinite(latitude + longitude) AND abs(latitude) <= 90 AND abs(longitude) <= 180
),
site_positions AS (
    SELECT station_id, wban, latitude, longitude FROM placed_stations
    QUALIFY row_number() OVER (PARTITION BY station_id, wban ORDER BY latitude, longitude) = 1
),
ranked_neighbours AS (
    SELECT *, row_number() OVER (
        PARTITION BY station_id, wban
        ORDER BY round(distance_km * 1000), neighbour_id, neighbour_wban)::INTEGER AS position
    FROM (
        SELECT a.station_id, a.wban, b.station_id AS neighbour_id, b.wban AS neighbour_wban,
               2 * 6371 * asin(least(1, sqrt(
                   pow(sin(radians(b.latitude - a.latitude) / 2), 2)
                   + cos(radians(a.latitude)) * cos(radians(b.latitude))
                   * pow(sin(radians(b.longitude - a.longitude) / 2), 2)))) AS distance_km
        FROM site_positions a
        JOIN site_positions b ON a.station_id <> b.station_id OR a.wban <> b.wban
    )
)
