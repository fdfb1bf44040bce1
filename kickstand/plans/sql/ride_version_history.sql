WITH cells AS (
    FROM (
        SELECT ride_id, record_id, received_at,
               COLUMNS(* EXCLUDE (ride_id, record_id, received_at))::VARCHAR
        FROM (SELECT * REPLACE (
            start_lat + 0.0 AS start_lat, start_lng + 0.0 AS start_lng,
            end_lat + 0.0 AS end_lat, end_lng + 0.0 AS end_lng
        ) FROM trip_feed)
        WHERE ride_id IS NOT NULL
    )
    UNPIVOT INCLUDE NULLS (value FOR name IN (COLUMNS(* EXCLUDE (ride_id, record_id, received_at))))
),
compared AS (
    SELECT *, lag(record_id) OVER arrival IS NULL AS is_first,
           value IS DISTINCT FROM lag(value) OVER arrival AS differs
    FROM cells
    WINDOW arrival AS (PARTITION BY ride_id, name ORDER BY received_at, record_id)
),
records AS (
    SELECT ride_id, record_id, received_at, bool_or(is_first OR differs) AS opens,
           string_agg(name, ',' ORDER BY list_position([
               'rideable_type', 'started_at', 'ended_at', 'start_station_name', 'start_station_id',
               'end_station_name', 'end_station_id', 'start_lat', 'start_lng', 'end_lat', 'end_lng',
               'member_casual'
           ], name)) FILTER (differs AND NOT is_first) AS changed
    FROM compared
    GROUP BY ALL
),
numbered AS (
    SELECT *, sum(opens::INTEGER) OVER (PARTITION BY ride_id ORDER BY received_at, record_id)::INTEGER
           AS version_no
    FROM records
)
SELECT ride_id, version_no,
       max(record_id) FILTER (opens) AS record_id,
       min(received_at) AS valid_from,
       lead(min(received_at)) OVER (PARTITION BY ride_id ORDER BY version_no) AS valid_to,
       count(*) AS records,
       coalesce(max(changed), '') AS changed_columns
FROM numbered
GROUP BY ride_id, version_no
