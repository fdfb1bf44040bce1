WITH one_way AS (
    SELECT * REPLACE (if(start_station_name_3 <> end_station_name_3, km, NULL) AS km)
    FROM ${measured_trips}
)
SELECT member_casual, rideable_type,
       count(*) AS rides,
       count(km) AS measured_rides,
       avg(km) AS mean_km,
       list_sort(list(km))[(count(km) + 1) // 2] AS median_km,
       list_sort(list(km / trip_duration_minutes * 60))[(count(km) + 1) // 2] AS median_kmh
FROM one_way
GROUP BY ALL
