SELECT ride_id, COLUMNS('_name(_[23])?$') FROM ${judged_trips}
