SELECT member_casual,
       row_number() OVER (
           PARTITION BY member_casual ORDER BY count(*) DESC, start_station_name_3, end_station_name_3
       )::INTEGER AS route_rank,
       start_station_name_3, end_station_name_3,
       count(*) AS rides,
       list_sort(list(trip_duration_minutes))[(count(*) + 1) // 2] AS median_minutes
FROM ${clean_trips}
GROUP BY member_casual, start_station_name_3, end_station_name_3
QUALIFY route_rank <= 10
