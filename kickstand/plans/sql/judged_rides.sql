-- Every row of the caller's `rides` with the columns that cleaning adds, and in `facts` all that
-- cleaning decides on.
WITH filled AS (
    SELECT *, coalesce(COLUMNS('^((?:start|end)_station_(?:name|id))$'), 'Out Of Station') AS '\1_1'
    FROM rides
),
names AS (SELECT unnest([start_station_name_1, end_station_name_1]) AS name FROM filled),
forms AS ${name_forms},
spans AS (
    SELECT *, [
        (sign(micros) * ((abs(micros) + 300000) // 600000) * 0.01)::DECIMAL(15, 2)
        FOR micros IN [
            datediff('microsecond', started_at::TIME, ended_at::TIME),
            datediff('microsecond', started_at, ended_at)
        ]
    ] AS minutes
    FROM filled
)
SELECT spans.* EXCLUDE (minutes),
       a.first_2 AS start_station_name_2, b.first_2 AS end_station_name_2,
       a.first_3 AS start_station_name_3, b.first_3 AS end_station_name_3,
       ['SUN', 'MON', 'TUES', 'WED', 'THURS', 'FRI', 'SAT'][dayofweek(started_at) + 1] AS day_of_week,
       upper(strftime(started_at, '%b')) AS month,
       hour(started_at)::INTEGER AS start_hour,
       hour(ended_at)::INTEGER AS end_hour,
       minutes[1] AS trip_duration_minutes,
       {
           located: coalesce(start_station_name, start_station_id, (start_lat + start_lng)::VARCHAR)
               || coalesce(end_station_name, end_station_id, (end_lat + end_lng)::VARCHAR)
               IS NOT NULL,
           active: nullif(rideable_type, 'docked_bike') IS NOT NULL,
           named: start_station_name || end_station_name IS NOT NULL,
           service: list_bool_or([
               regexp_matches(text, '(Vaccination Site|REPAIR MOBILE STATION| - TESTING| - Test)$')
               FOR text IN [start_station_name_1, end_station_name_1]
           ]),
           elapsed: minutes[2],
           start_forms: a,
           end_forms: b
       } AS facts
FROM spans
JOIN forms AS a ON a.name = start_station_name_1
JOIN forms AS b ON b.name = end_station_name_1
