SELECT floor(lat * 256)::INTEGER AS lat_cell, floor(lng * 256)::INTEGER AS lng_cell,
       count(*) AS ended_rides,
       count(*) FILTER (coalesce(name, station_id) IS NULL) AS out_of_station_rides,
       count(*) FILTER (coalesce(name, station_id) IS NULL AND member_casual = 'casual')
           AS casual_out_of_station_rides,
       out_of_station_rides / ended_rides AS out_of_station_share
FROM ${raw_ends}
WHERE side = 'end' AND has_point
GROUP BY lat_cell, lng_cell
HAVING out_of_station_rides > 0
