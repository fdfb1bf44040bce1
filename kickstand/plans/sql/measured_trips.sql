-- The cleaned rides with the distance between their ends.
SELECT *, ${great_circle_km} AS km
FROM (
    SELECT *, start_lat AS lat_a, start_lng AS lng_a, end_lat AS lat_b, end_lng AS lng_b
    FROM ${clean_trips}
)
