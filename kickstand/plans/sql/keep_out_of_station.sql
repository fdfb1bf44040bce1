SELECT * EXCLUDE (
    start_station_name_2, end_station_name_2, start_station_name_3, end_station_name_3,
    day_of_week, month, start_hour, end_hour, trip_duration_minutes, facts
)
FROM ${judged_trips}
WHERE facts.located AND facts.active AND NOT facts.service
