WITH versions AS (
    SELECT *, false AS rebuilt FROM ${clean_trips}
    UNION ALL
    SELECT *, true FROM ${clean_trips_as_intended}
)
SELECT strftime(started_at, '%Y-%m') AS start_month,
       count(*) AS rides,
       count(*) FILTER (start_station_name || end_station_name IS NULL) AS out_of_station_rides,
       sum(trip_duration_minutes)::DECIMAL(25, 2) AS total_minutes
FROM versions
WHERE rebuilt = (start_month IN ('2023-06', '2023-07'))
GROUP BY start_month
