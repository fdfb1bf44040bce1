SELECT * FROM ${keep_out_of_station} WHERE start_station_name || end_station_name IS NOT NULL
