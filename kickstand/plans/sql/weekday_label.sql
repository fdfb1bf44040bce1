SELECT ride_id, day_of_week FROM ${judged_trips}
