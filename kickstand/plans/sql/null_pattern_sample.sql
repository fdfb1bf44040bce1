FROM trips
WHERE (start_station_name IS NULL, start_station_id IS NULL) = (true, false)
ORDER BY ALL NULLS LAST
LIMIT 10
