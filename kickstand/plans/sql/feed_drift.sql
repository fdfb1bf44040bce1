WITH both_tables AS (
    SELECT *, true AS is_old FROM trips
    UNION ALL BY NAME SELECT *, false AS is_old FROM trip_feed
    UNION ALL BY NAME SELECT NULL AS is_old
),
counts AS (
    SELECT column_name, value, count(*) FILTER (is_old) AS old, count(*) FILTER (NOT is_old) AS new
    FROM both_tables UNPIVOT INCLUDE NULLS (
        value FOR column_name IN (rideable_type, member_casual, start_station_name, end_station_name)
    )
    GROUP BY ALL
)
SELECT column_name,
       count(*) FILTER (old > 0) AS history_values,
       count(*) FILTER (new > 0) AS feed_values,
       count(*) FILTER (old = 0 AND new > 0) AS new_values,
       sum(if(old = 0, new, 0))::BIGINT AS new_value_rows,
       sum(abs(
           old / (SELECT nullif(count(*), 0) FROM trips)
           - new / (SELECT nullif(count(*), 0) FROM trip_feed)
       )) / 2 AS distance
FROM counts
GROUP BY column_name
