WITH loose AS (
    SELECT ride_id, side, lat, lng FROM ${raw_ends}
    WHERE name IS NULL AND station_id IS NULL AND has_point
),
nearest AS (
    SELECT lat_a AS lat, lng_a AS lng, station_id, 1000 * ${great_circle_km} AS distance_m
    FROM (SELECT DISTINCT lat AS lat_a, lng AS lng_a FROM loose)
    JOIN (SELECT station_id, lat AS lat_b, lng AS lng_b FROM stations)
        ON lat_b BETWEEN lat_a - 0.002 AND lat_a + 0.002
    WHERE distance_m <= 150
    QUALIFY row_number() OVER (PARTITION BY lat_a, lng_a ORDER BY distance_m, station_id) = 1
)
FROM loose LEFT JOIN nearest USING (lat, lng)
