SELECT grouping(member_casual, rideable_type, month, day_of_week)::INTEGER AS rolled_up,
       member_casual, rideable_type, month, day_of_week,
       count(*) AS rides,
       sum(trip_duration_minutes)::DECIMAL(25, 2) AS total_minutes,
       count(DISTINCT start_station_name_3) AS start_stations
FROM ${clean_trips}
GROUP BY CUBE (member_casual, rideable_type, month, day_of_week)
HAVING count(*) > 0
