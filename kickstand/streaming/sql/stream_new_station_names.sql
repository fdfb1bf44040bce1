WITH known AS (SELECT name FROM ${raw_name_uses} UNION SELECT station_name FROM stations),
fed AS (SELECT unnest([start_station_name, end_station_name]) AS name, received_at FROM trip_feed),
forms AS (
    WITH names AS (FROM known UNION SELECT name FROM fed)
    FROM ${name_forms}
)
SELECT name AS station_name,
       count(*) AS uses,
       min(received_at) AS first_received,
       first_3 AS cleaned_name,
       first_3 IN (SELECT first_3 FROM known JOIN forms USING (name)) AS maps_to_known
FROM fed JOIN forms USING (name) ANTI JOIN known USING (name)
GROUP BY name, first_3
