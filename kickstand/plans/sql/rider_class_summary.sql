SELECT member_casual,
       count(*) AS rides,
       count(*) / sum(count(*)) OVER () AS ride_share,
       avg(trip_duration_minutes) AS mean_minutes,
       stddev_samp(trip_duration_minutes) AS stddev_minutes,
       list_sort(list(trip_duration_minutes))[(count(*) + 1) // 2] AS median_minutes,
       list_sort(list(trip_duration_minutes))[(9 * count(*) + 9) // 10] AS p90_minutes,
       avg((isodow(started_at) >= 6)::INTEGER) AS weekend_share,
       avg((start_station_name_3 = end_station_name_3)::INTEGER) AS round_trip_share
FROM ${clean_trips}
GROUP BY member_casual
