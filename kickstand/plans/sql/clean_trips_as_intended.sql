SELECT * EXCLUDE (facts) REPLACE (
    facts.start_forms.longest_2 AS start_station_name_2,
    facts.end_forms.longest_2 AS end_station_name_2,
    facts.start_forms.longest_3 AS start_station_name_3,
    facts.end_forms.longest_3 AS end_station_name_3,
    facts.elapsed AS trip_duration_minutes
)
FROM ${judged_trips}
WHERE facts.located AND facts.active AND NOT facts.service AND facts.elapsed >= 1
