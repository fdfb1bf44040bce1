SELECT origin.district AS start_district, destination.district AS end_district,
       count(*) AS rides,
       count(*) FILTER (member_casual = 'casual') AS casual_rides,
       rides / sum(rides) OVER (PARTITION BY start_district) AS origin_share
FROM ${clean_trips}
LEFT JOIN stations AS origin ON origin.station_id = start_station_id
LEFT JOIN stations AS destination ON destination.station_id = end_station_id
GROUP BY start_district, end_district
