WITH rides AS (FROM trip_feed)
SELECT date_trunc('hour', received_at) AS received_hour,
       count(*) AS total_rows,
       count(*) FILTER (has_nulls) AS rows_with_nulls,
       count(*) FILTER (is_docked) AS docked_rows,
       count(*) FILTER (is_decorated) AS decorated_rows,
       count(*) FILTER (is_service) AS service_rows,
       count(*) FILTER (is_short) AS short_rows
FROM ${audited_rides}
GROUP BY received_hour
