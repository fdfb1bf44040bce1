SELECT *, count(*) OVER (PARTITION BY ride_id) AS source_rows
FROM trips
WHERE ride_id IS NOT NULL
QUALIFY 1 = row_number() OVER (
    PARTITION BY ride_id
    ORDER BY list_count([
                 rideable_type, start_station_name, start_station_id, end_station_name,
                 end_station_id, member_casual
             ])
             + list_count([started_at, ended_at])
             + list_count([start_lat, start_lng, end_lat, end_lng]) DESC,
             trips
)
UNION ALL
SELECT *, count(*) FROM trips WHERE ride_id IS NULL GROUP BY ALL
