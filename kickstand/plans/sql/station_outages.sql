WITH named AS (
    SELECT start_station_id AS station_id, started_at::DATE AS day, start_station_name AS name,
           count(*) AS rides
    FROM trips
    WHERE start_station_id IS NOT NULL AND started_at IS NOT NULL
    GROUP BY ALL
),
daily AS (
    SELECT station_id, day, sum(rides) AS rides,
           first(name ORDER BY rides DESC, name) FILTER (name IS NOT NULL) AS name
    FROM named
    GROUP BY station_id, day
),
town AS (SELECT day, sum(rides) AS town_rides FROM daily GROUP BY day),
shares AS (
    SELECT station_id, opened, rides, rides / sum(town_rides) AS share
    FROM (SELECT station_id, min(day) AS opened, max(day) AS closed, sum(rides) AS rides FROM daily GROUP BY ALL)
    JOIN town ON day BETWEEN opened AND closed
    GROUP BY station_id, opened, rides
),
silences AS (
    SELECT station_id, name, day + 1 AS first_date, resumed IS NULL AS is_ongoing,
           coalesce(resumed - 1, (SELECT max(day) FROM town)) AS last_date
    FROM (SELECT *, lead(day) OVER (PARTITION BY station_id ORDER BY day) AS resumed FROM daily)
),
outages AS (
    SELECT station_id, first_date, last_date, share * sum(town_rides) AS expected_rides, is_ongoing,
           name, opened
    FROM silences
    JOIN shares USING (station_id)
    JOIN town ON day BETWEEN first_date AND last_date
    GROUP BY station_id, first_date, last_date, is_ongoing, name, opened, share, rides
    HAVING exp(-expected_rides) < 0.0001
       AND (NOT is_ongoing OR pow(rides / (rides + expected_rides), rides - 2) < 0.0001)
),
newcomers AS (
    SELECT station_id AS new_id, name AS new_name, min(day) AS since, sum(rides) AS new_rides
    FROM named
    GROUP BY ALL
)
SELECT * EXCLUDE (name, opened),
       (SELECT first(new_id ORDER BY new_rides DESC, new_id) FROM newcomers
        WHERE new_name = name AND new_id <> station_id AND since > opened
          AND since BETWEEN first_date - 1 AND last_date AND 4 * new_rides >= expected_rides
       ) AS renumbered_as
FROM outages
