SELECT s.file_name, s.line_no,
       CASE WHEN s.is_header THEN 'header'
            WHEN s.is_short THEN 'short'
            WHEN s.country <> 'US' THEN 'foreign'
            WHEN s.state = '' THEN 'no_state'
            WHEN r.station_id IS NULL THEN 'no_reading'
            WHEN r.t IS NULL OR r.n IS NULL THEN 'bad_number'
            ELSE 'used' END AS outcome
FROM station_line_fields s LEFT JOIN last_closed_year_readings r ON r.station_id = s.station_id
