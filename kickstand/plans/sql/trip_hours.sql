SELECT ride_id, start_hour, end_hour FROM ${judged_trips}
