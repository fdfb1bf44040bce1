SELECT *
FROM trips
WHERE coalesce(start_station_name, start_station_id, (start_lat + start_lng)::VARCHAR) IS NOT NULL
  AND coalesce(end_station_name, end_station_id, (end_lat + end_lng)::VARCHAR) IS NOT NULL
