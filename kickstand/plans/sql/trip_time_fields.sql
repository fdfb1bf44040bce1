SELECT ride_id, started_at, ended_at, day_of_week, month, start_hour, end_hour,
       trip_duration_minutes, facts.elapsed AS elapsed_minutes
FROM ${judged_trips}
