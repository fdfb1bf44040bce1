SELECT ride_id, COLUMNS('_3$') FROM ${judged_trips}
