SELECT month, day_of_week, start_hour, start_station_name_3, rideable_type, member_casual,
       count(*) AS rides,
       sum(trip_duration_minutes)::DECIMAL(25, 2) AS total_minutes
FROM ${clean_trips}
GROUP BY ALL
