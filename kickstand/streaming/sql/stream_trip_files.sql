WITH rides AS (SELECT * EXCLUDE (line_no) FROM ${load_trip_files})
FROM ${cleaned_rides}
