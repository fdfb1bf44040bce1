WITH marked AS (
    SELECT *, started_at > INTERVAL 120 SECONDS + lag(started_at) OVER (
               PARTITION BY start_station_name_3, end_station_name_3 ORDER BY started_at
           ) AS after_pause
    FROM ${clean_trips}
    WHERE ride_id IS NOT NULL
),
parties AS (
    SELECT *, count(*) FILTER (after_pause) OVER (
               PARTITION BY start_station_name_3, end_station_name_3 ORDER BY started_at
           ) AS party
    FROM marked
)
SELECT start_station_name_3, end_station_name_3,
       min(started_at) AS first_start,
       max(started_at) AS last_start,
       count(DISTINCT ride_id) AS riders,
       count(DISTINCT ride_id) FILTER (member_casual = 'casual') AS casual_riders
FROM parties
GROUP BY start_station_name_3, end_station_name_3, party
HAVING riders >= 2
