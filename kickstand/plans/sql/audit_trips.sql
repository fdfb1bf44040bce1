WITH rides AS (FROM trips)
SELECT count(*) AS total_rows,
       (SELECT count(*) FROM ${duplicate_rows}) AS duplicate_groups,
       count(*) FILTER (has_nulls) AS rows_with_nulls,
       count(*) FILTER (is_docked) AS docked_rows,
       count(*) FILTER (is_decorated) AS decorated_rows,
       count(*) FILTER (is_service) AS service_rows,
       count(*) FILTER (is_short) AS short_rows
FROM ${audited_rides}
