SELECT ride_id, start_station_name, end_station_name,
       facts.start_forms.longest_2 AS start_station_name_2,
       facts.end_forms.longest_2 AS end_station_name_2,
       facts.start_forms.longest_3 AS start_station_name_3,
       facts.end_forms.longest_3 AS end_station_name_3
FROM ${judged_trips}
