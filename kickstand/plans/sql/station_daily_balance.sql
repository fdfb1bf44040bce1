WITH levels AS (
    SELECT station_name, event_time::DATE AS event_date, side,
           sum(if(side = 'start', 1, -1)) OVER (
               PARTITION BY station_name, event_date ORDER BY event_time
           ) AS excess
    FROM ${cleaned_ends}
)
SELECT station_name, event_date,
       count(*) FILTER (side = 'start') AS departures,
       count(*) FILTER (side = 'end') AS arrivals,
       arrivals - departures AS net_flow,
       greatest(max(excess), 0)::BIGINT AS bikes_needed
FROM levels
GROUP BY station_name, event_date
