SELECT * FROM ${min_duration_inclusive} WHERE trip_duration_minutes <> 1
