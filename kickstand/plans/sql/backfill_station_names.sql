WITH ends AS (FROM ${raw_ends} WHERE station_id IS NOT NULL),
sightings AS (
    SELECT station_id, event_time AS name_seen_at, min(name) AS filled_name
    FROM ends
    WHERE name IS NOT NULL AND event_time IS NOT NULL
    GROUP BY ALL
)
SELECT ride_id, side, ends.station_id, event_time, filled_name, name_seen_at
FROM ends
ASOF LEFT JOIN sightings ON ends.station_id = sightings.station_id AND event_time >= name_seen_at
WHERE name IS NULL
