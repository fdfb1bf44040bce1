WITH starts AS (SELECT started_at::DATE AS ride_date, member_casual, 1 AS ride FROM ${clean_trips}),
calendar AS (
    SELECT unnest((
               SELECT generate_series(min(ride_date), max(ride_date), INTERVAL 1 DAY) FROM starts
           ))::DATE AS ride_date,
           member_casual
    FROM (SELECT DISTINCT member_casual FROM starts)
)
SELECT ride_date, member_casual, count(ride) AS rides,
       if(count(*) OVER week = 7, avg(rides) OVER week, NULL) AS mean_7d,
       sum(rides) OVER (PARTITION BY member_casual ORDER BY ride_date)::BIGINT AS running_rides
FROM (FROM starts UNION ALL BY NAME FROM calendar)
GROUP BY ride_date, member_casual
WINDOW week AS (PARTITION BY member_casual ORDER BY ride_date ROWS 6 PRECEDING)
