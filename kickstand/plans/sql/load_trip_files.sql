SELECT file_name, line_no, field[1] AS ride_id, field[2] AS rideable_type,
       try_cast(field[3] AS TIMESTAMP) AS started_at, try_cast(field[4] AS TIMESTAMP) AS ended_at,
       field[5] AS start_station_name, field[6] AS start_station_id,
       field[7] AS end_station_name, field[8] AS end_station_id,
       try_cast(field[9] AS DOUBLE) AS start_lat, try_cast(field[10] AS DOUBLE) AS start_lng,
       try_cast(field[11] AS DOUBLE) AS end_lat, try_cast(field[12] AS DOUBLE) AS end_lng,
       field[13] AS member_casual
FROM ${judged_lines}
WHERE status = 'good'
