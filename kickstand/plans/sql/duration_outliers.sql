WITH cleaned AS ${clean_trips},
routes AS (
    SELECT start_station_name_3, end_station_name_3,
           list_sort(list(trip_duration_minutes))[(count(*) + 3) // 4] AS q1_minutes,
           list_sort(list(trip_duration_minutes))[(3 * count(*) + 3) // 4] AS q3_minutes
    FROM cleaned
    GROUP BY ALL
    HAVING count(*) >= 10
)
SELECT ride_id, started_at, start_station_name_3, end_station_name_3, trip_duration_minutes,
       q1_minutes, q3_minutes
FROM cleaned JOIN routes USING (start_station_name_3, end_station_name_3)
WHERE trip_duration_minutes > q3_minutes + 1.5 * (q3_minutes - q1_minutes)
