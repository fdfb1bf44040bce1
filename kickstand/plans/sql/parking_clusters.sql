WITH RECURSIVE dense AS (
    SELECT floor(lat * 1024)::INTEGER AS y, floor(lng * 1024)::INTEGER AS x,
           count(*) AS rides, count(*) FILTER (member_casual = 'casual') AS casual_rides
    FROM ${raw_ends}
    WHERE side = 'end' AND has_point AND coalesce(name, station_id) IS NULL
    GROUP BY y, x
    QUALIFY rides >= 2 AND rides * 5000 >= sum(rides) OVER ()
),
reach AS (
    SELECT y, x, y AS other_y, x AS other_x FROM dense
    UNION
    SELECT reach.y, reach.x, dense.y, dense.x
    FROM reach, range(-1, 2) AS north(dy), range(-1, 2) AS east(dx), dense
    WHERE dense.y = other_y + dy AND dense.x = other_x + dx
),
corners AS (SELECT y, x, min([other_y, other_x]) AS corner FROM reach GROUP BY ALL)
SELECT corner[1] AS lat_cell, corner[2] AS lng_cell, count(*) AS cells,
       sum(rides)::BIGINT AS rides, sum(casual_rides)::BIGINT AS casual_rides
FROM dense JOIN corners USING (y, x)
GROUP BY corner
