WITH raw AS (SELECT started_at::DATE AS ride_date, count(*) AS rides FROM trips GROUP BY ALL),
kept AS (SELECT started_at::DATE AS ride_date, count(*) AS kept FROM ${clean_trips} GROUP BY ALL),
days AS (
    SELECT ride_date, rides, rides - coalesce(kept, 0) AS dropped_rides,
           sum(rides) OVER earlier AS earlier_rides,
           sum(dropped_rides) OVER earlier AS earlier_dropped
    FROM raw LEFT JOIN kept USING (ride_date)
    WHERE ride_date IS NOT NULL
    WINDOW earlier AS (
        ORDER BY ride_date RANGE BETWEEN INTERVAL 28 DAYS PRECEDING AND INTERVAL 1 DAY PRECEDING
    )
)
SELECT ride_date, rides, dropped_rides,
       dropped_rides / rides AS drop_rate,
       earlier_dropped / earlier_rides AS baseline_rate,
       (2 * dropped_rides * earlier_rides > 3 * earlier_dropped * rides) IS TRUE AS alert
FROM days
