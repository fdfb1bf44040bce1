WITH starts AS (
    SELECT start_station_name_3,
           count(*) FILTER (
               member_casual = 'casual' AND isodow(started_at) <= 5
               AND start_hour IN (7, 8, 9, 16, 17, 18) AND start_station_name_3 <> end_station_name_3
           ) AS commute_rides,
           count(*) FILTER (member_casual = 'casual') AS casual_rides,
           count(*) AS rides
    FROM ${clean_trips}
    GROUP BY start_station_name_3
)
SELECT start_station_name_3, row_number() OVER ranking::INTEGER AS target_rank,
       commute_rides, casual_rides, casual_rides / rides AS casual_share,
       sum(commute_rides) OVER ranking / sum(commute_rides) OVER () AS cumulative_share
FROM starts
WHERE commute_rides > 0
WINDOW ranking AS (ORDER BY commute_rides DESC, start_station_name_3)
