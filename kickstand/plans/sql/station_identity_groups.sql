WITH RECURSIVE links AS (
    SELECT station_id, cleaned_name AS station_name, count(*) AS uses
    FROM ${raw_ends}
    WHERE station_id <> '' AND cleaned_name <> ''
    GROUP BY ALL
),
reach AS (
    SELECT DISTINCT station_id, station_id AS other_id FROM links
    UNION
    SELECT reach.station_id, onward.station_id
    FROM reach
    JOIN links ON links.station_id = other_id
    JOIN links AS onward USING (station_name)
),
labelled AS (
    FROM links JOIN (SELECT station_id, min(other_id) AS root FROM reach GROUP BY ALL) USING (station_id)
),
members AS (SELECT root, station_name, sum(uses)::BIGINT AS uses FROM labelled GROUP BY ALL),
sizes AS (SELECT root, count(DISTINCT station_id) AS group_ids FROM labelled GROUP BY ALL)
SELECT station_name, uses,
       first(station_name) OVER (PARTITION BY root ORDER BY uses DESC, station_name) AS group_name,
       count(*) OVER (PARTITION BY root) AS group_names,
       group_ids
FROM members JOIN sizes USING (root)
