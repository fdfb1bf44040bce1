SELECT date_trunc('hour', started_at) AS hour_start, start_station_name_3,
       count(*) AS rides,
       count(*) FILTER (member_casual = 'casual') AS casual_rides
FROM ${timely_feed_cleaned}
GROUP BY ALL
