SELECT ride_id, month FROM ${judged_trips}
