WITH events AS (
    SELECT unnest([started_at, ended_at, started_at::DATE::TIMESTAMP]) AS instant,
           unnest([1, -1, 0]) AS change
    FROM ${clean_trips_as_intended}
),
levels AS (SELECT *, sum(change) OVER (ORDER BY instant)::BIGINT AS under_way FROM events)
SELECT instant::DATE AS ride_date,
       count(*) FILTER (change = 1) AS started_rides,
       max(under_way) AS peak_rides,
       first(instant ORDER BY under_way DESC, instant) AS peak_at
FROM levels
GROUP BY ride_date
HAVING started_rides > 0
