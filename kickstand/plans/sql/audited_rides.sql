-- Every row of the caller's `rides` with a flag for each finding of the audit.
SELECT *,
       start_station_name || start_station_id || end_station_name || end_station_id
           || end_lat || end_lng IS NULL AS has_nulls,
       rideable_type = 'docked_bike' AS is_docked,
       start_station_name_1 <> start_station_name_2 OR end_station_name_1 <> end_station_name_2
           AS is_decorated,
       facts.service AS is_service,
       facts.active AND facts.named AND NOT facts.service AND trip_duration_minutes < 1 AS is_short
FROM ${judged_rides}
