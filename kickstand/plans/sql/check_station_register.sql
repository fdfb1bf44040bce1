WITH names AS (SELECT station_name AS name FROM stations),
register AS (
    SELECT station_id, first_3 AS listed_name, lat AS lat_b, lng AS lng_b
    FROM stations JOIN ${name_forms} ON name = station_name
),
seen AS (
    SELECT station_id, side, cleaned_name, lat AS lat_a, lng AS lng_a
    FROM ${raw_ends}
    WHERE station_id IS NOT NULL
)
SELECT station_id,
       CASE WHEN listed_name IS NULL THEN 'unregistered'
            WHEN count(side) = 0 THEN 'unused'
            ELSE 'matched' END AS status,
       count(side) AS uses,
       if(listed_name IS NULL, NULL, count(*) FILTER (cleaned_name <> listed_name)) AS other_name_uses,
       if(listed_name IS NULL, NULL, count(*) FILTER (${great_circle_km} > 0.5)) AS far_uses
FROM seen FULL JOIN register USING (station_id)
GROUP BY station_id, listed_name
