SELECT ride_id, rideable_type, started_at, ended_at, start_station_name, start_station_id,
       end_station_name, end_station_id, start_lat, start_lng, end_lat, end_lng, member_casual,
       CASE
           WHEN NOT facts.located THEN 'no_endpoint'
           WHEN rideable_type IS NULL THEN 'null_bike_type'
           WHEN NOT facts.active THEN 'docked_bike'
           WHEN facts.service THEN 'service_station'
           WHEN NOT facts.named THEN 'null_station_name'
           WHEN facts.elapsed IS NULL THEN 'null_time'
           WHEN facts.elapsed > 1 THEN 'date_ignored'
           ELSE 'too_short'
       END AS reason
FROM ${judged_trips}
WHERE (facts.active AND facts.named AND NOT facts.service AND trip_duration_minutes > 1) IS NOT TRUE
