SELECT ride_id, COLUMNS('_1$') FROM ${judged_trips}
