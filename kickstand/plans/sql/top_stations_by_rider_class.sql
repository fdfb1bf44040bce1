SELECT member_casual, side,
       row_number() OVER (PARTITION BY member_casual, side ORDER BY count(*) DESC, station_name)::INTEGER
           AS station_rank,
       station_name,
       count(*) AS rides,
       count(*) / sum(count(*)) OVER (PARTITION BY side, station_name) AS station_share
FROM ${cleaned_ends}
GROUP BY member_casual, side, station_name
QUALIFY station_rank <= 10
