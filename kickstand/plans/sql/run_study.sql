WITH ends AS (
    SELECT unnest(['start', 'end']) AS side,
           unnest([start_station_name_3, end_station_name_3]) AS station_name
    FROM ${both_years_cleaned}
)
SELECT side,
       row_number() OVER (PARTITION BY side ORDER BY count(*) DESC, station_name)::INTEGER
           AS station_rank,
       station_name,
       count(*) AS count_station
FROM ends
GROUP BY side, station_name
QUALIFY station_rank <= 10
