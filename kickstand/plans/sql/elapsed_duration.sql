SELECT ride_id, facts.elapsed AS trip_duration_minutes FROM ${judged_trips}
