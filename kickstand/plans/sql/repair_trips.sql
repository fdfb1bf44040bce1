WITH numbered AS MATERIALIZED (SELECT row_number() OVER () AS row_no, * FROM trips),
ends AS (
    SELECT row_no, 'start' AS side, start_station_name AS name, start_station_id AS id,
           start_lat AS lat_a, start_lng AS lng_a
    FROM numbered
    UNION ALL
    SELECT row_no, 'end', end_station_name, end_station_id, end_lat, end_lng FROM numbered
),
register AS (SELECT station_id, station_name, lat AS lat_b, lng AS lng_b FROM stations),
nearest AS (
    SELECT row_no, side, station_id AS nearest_id, 1000 * ${great_circle_km} AS metres
    FROM (FROM ends WHERE name IS NULL AND id IS NULL)
    JOIN register ON lat_b BETWEEN lat_a - 0.002 AND lat_a + 0.002
    WHERE metres <= 150
    QUALIFY row_number() OVER (PARTITION BY row_no, side ORDER BY metres, station_id) = 1
),
judged AS (
    SELECT *, CASE
        WHEN nearest_id IS NOT NULL THEN 'snapped'
        WHEN station_id IS NULL THEN NULL
        WHEN name IS NULL THEN if(1000 * ${great_circle_km} > 500, NULL, 'named')
        WHEN name = station_name
         AND (abs(lat_a) <= 90 AND abs(lng_a) <= 180 AND abs(lat_a) + abs(lng_a) > 0) IS NOT TRUE
         AND abs(lat_b) <= 90 AND abs(lng_b) <= 180 AND abs(lat_b) + abs(lng_b) > 0 THEN 'placed'
    END AS repair
    FROM ends
    LEFT JOIN nearest USING (row_no, side)
    LEFT JOIN register ON station_id = coalesce(id, nearest_id)
),
repaired AS (
    SELECT row_no, side, repair,
           if(repair IS NULL, name, station_name) AS name,
           coalesce(id, nearest_id) AS id,
           if(repair = 'placed', lat_b, lat_a) AS lat,
           if(repair = 'placed', lng_b, lng_a) AS lng
    FROM judged
)
SELECT ride_id, rideable_type, started_at, ended_at,
       a.name AS start_station_name, a.id AS start_station_id,
       b.name AS end_station_name, b.id AS end_station_id,
       a.lat AS start_lat, a.lng AS start_lng, b.lat AS end_lat, b.lng AS end_lng,
       member_casual, a.repair AS start_repair, b.repair AS end_repair
FROM numbered
JOIN (FROM repaired WHERE side = 'start') AS a USING (row_no)
JOIN (FROM repaired WHERE side = 'end') AS b USING (row_no)
