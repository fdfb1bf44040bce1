WITH cleaned AS ${clean_trips},
grid AS (
    SELECT *, unnest(range(24))::INTEGER AS start_hour
    FROM (
        SELECT DISTINCT member_casual,
               unnest(['SUN', 'MON', 'TUES', 'WED', 'THURS', 'FRI', 'SAT']) AS day_of_week
        FROM cleaned
    )
)
SELECT member_casual, day_of_week, start_hour,
       count(trip_duration_minutes) AS rides,
       rides / sum(rides) OVER (PARTITION BY member_casual) AS class_share,
       avg(trip_duration_minutes) AS mean_minutes
FROM (FROM cleaned UNION ALL BY NAME FROM grid)
GROUP BY member_casual, day_of_week, start_hour
