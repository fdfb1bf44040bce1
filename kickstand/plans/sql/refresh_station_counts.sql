WITH states AS (
    SELECT start_station_name_3, true AS is_before, ride_id IN (SELECT ride_id FROM trip_feed) AS in_feed
    FROM ${clean_trips}
    UNION ALL
    SELECT start_station_name_3, false, record_id IS NOT NULL FROM ${upsert_cleaned_trips}
)
SELECT start_station_name_3,
       count(*) FILTER (is_before) AS count_before,
       count(*) FILTER (is_before AND in_feed) AS removed_rows,
       count(*) FILTER (NOT is_before AND in_feed) AS added_rows,
       count(*) FILTER (NOT is_before) AS count_station
FROM states
GROUP BY ALL
