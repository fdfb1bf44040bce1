SELECT member_casual,
       least(floor(trip_duration_minutes)::INTEGER // 5 * 5, 120) AS from_minutes,
       count(*) AS rides,
       rides / sum(rides) OVER (PARTITION BY member_casual) AS class_share,
       sum(rides) OVER (PARTITION BY member_casual ORDER BY from_minutes)
           / sum(rides) OVER (PARTITION BY member_casual) AS cumulative_share
FROM ${clean_trips}
GROUP BY member_casual, from_minutes
