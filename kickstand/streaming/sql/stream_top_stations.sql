SELECT started_at::DATE AS ride_date,
       row_number() OVER (PARTITION BY ride_date ORDER BY count(*) DESC, start_station_name_3)::INTEGER
           AS station_rank,
       start_station_name_3,
       count(*) AS count_station
FROM ${latest_feed_cleaned}
GROUP BY ride_date, start_station_name_3
QUALIFY station_rank <= 10
