SELECT COLUMNS('(.+_(?:station_name|station_id|lat|lng))$') IS NULL AS '\1_is_null', count(*) AS count
FROM trips
GROUP BY ALL
