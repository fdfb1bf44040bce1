-- Both ends of every cleaned ride.
SELECT member_casual,
       unnest(['start', 'end']) AS side,
       unnest([start_station_name_3, end_station_name_3]) AS station_name,
       unnest([started_at, ended_at]) AS event_time
FROM ${clean_trips}
