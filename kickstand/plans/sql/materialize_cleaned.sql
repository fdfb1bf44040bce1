SELECT * FROM ${clean_trips}
