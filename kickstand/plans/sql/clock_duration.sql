SELECT ride_id, trip_duration_minutes FROM ${judged_trips}
