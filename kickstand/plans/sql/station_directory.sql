WITH ends AS (
    SELECT *, count(cleaned_name) OVER (PARTITION BY station_id, cleaned_name) AS name_uses
    FROM ${raw_ends}
    WHERE station_id IS NOT NULL
)
SELECT station_id,
       count(*) AS uses,
       count(DISTINCT cleaned_name) AS name_count,
       first(cleaned_name ORDER BY name_uses DESC, cleaned_name) AS usual_name,
       list_sort(list(lat) FILTER (has_point))[(count(*) FILTER (has_point) + 1) // 2] AS median_lat,
       list_sort(list(lng) FILTER (has_point))[(count(*) FILTER (has_point) + 1) // 2] AS median_lng,
       min(event_time) AS first_seen,
       max(event_time) AS last_seen
FROM ends
GROUP BY station_id
