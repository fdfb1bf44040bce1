WITH daily AS (
    SELECT start_station_id AS station_id, started_at::DATE AS day, start_station_name AS station_name
    FROM trips
    WHERE station_id IS NOT NULL AND day IS NOT NULL AND station_name IS NOT NULL
    GROUP BY station_id, day, station_name
    QUALIFY row_number() OVER (PARTITION BY station_id, day ORDER BY count(*) DESC, station_name) = 1
),
islands AS (
    SELECT *, day = max(day) OVER (PARTITION BY station_id) AS is_last,
           row_number() OVER (PARTITION BY station_id ORDER BY day)
           - row_number() OVER (PARTITION BY station_id, station_name ORDER BY day) AS island
    FROM daily
)
SELECT station_id, min(day) AS first_date, max(day) AS last_date, station_name,
       count(*) AS observed_days, bool_or(is_last) AS is_current
FROM islands
GROUP BY station_id, station_name, island
