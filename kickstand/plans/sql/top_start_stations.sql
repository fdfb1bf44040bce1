FROM ${station_counts} ORDER BY 2 DESC, 1 LIMIT 10
