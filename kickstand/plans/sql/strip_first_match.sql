SELECT ride_id, COLUMNS('_2$') FROM ${judged_trips}
