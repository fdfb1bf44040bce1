WITH profiles AS (
    SELECT start_station_name_3 AS station, day_of_week, start_hour, count(*) AS n
    FROM ${clean_trips}
    WHERE member_casual = 'casual'
    GROUP BY ALL
),
sizes AS (SELECT station, sum(n)::BIGINT AS rides, sqrt(sum(n * n)) AS norm FROM profiles GROUP BY ALL),
seeds AS (FROM sizes ORDER BY rides DESC, station LIMIT 10),
cosines AS (
    SELECT seeds.station AS seed_station, sizes.station AS station_name, sizes.rides AS casual_rides,
           sum(a.n * b.n) / any_value(seeds.norm * sizes.norm) AS similarity
    FROM seeds
    JOIN profiles AS a USING (station)
    JOIN profiles AS b USING (day_of_week, start_hour)
    JOIN sizes ON sizes.station = b.station AND sizes.station <> seeds.station
    GROUP BY ALL
)
SELECT seed_station,
       row_number() OVER (
           PARTITION BY seed_station ORDER BY round(similarity, 9) DESC, station_name
       )::INTEGER AS match_rank,
       station_name, similarity, casual_rides
FROM cosines
QUALIFY match_rank <= 5
