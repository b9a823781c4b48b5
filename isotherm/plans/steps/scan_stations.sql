SELECT cut AS line FROM station_line_fields
