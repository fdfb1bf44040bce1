SELECT start_station_name_3, count(*) AS count_station
FROM ${clean_trips}
GROUP BY ALL
ORDER BY 2 DESC, 1
