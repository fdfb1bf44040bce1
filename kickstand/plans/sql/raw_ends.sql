-- Both ends of every raw ride, with the cleaned name and whether the point is valid.
WITH ends AS (
    SELECT ride_id, member_casual, 'start' AS side, started_at AS event_time,
           start_station_id AS station_id, start_station_name AS name,
           start_lat AS lat, start_lng AS lng
    FROM trips
    UNION ALL
    SELECT ride_id, member_casual, 'end', ended_at, end_station_id, end_station_name, end_lat, end_lng
    FROM trips
),
names AS (SELECT name FROM ends)
SELECT ends.*, first_3 AS cleaned_name,
       (abs(lat) <= 90 AND abs(lng) <= 180 AND abs(lat) + abs(lng) > 0) IS TRUE AS has_point
FROM ends
LEFT JOIN ${name_forms} USING (name)
