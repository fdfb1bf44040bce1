-- The raw trip table and the good export lines, cleaned together.
WITH rides AS (FROM trips UNION ALL SELECT * EXCLUDE (file_name, line_no) FROM ${load_trip_files})
FROM ${cleaned_rides}
