WITH verdicts AS (
    SELECT reason, member_casual, start_station_id, end_station_id, started_at, ended_at
    FROM ${quarantine_trips}
    UNION ALL
    SELECT 'kept', member_casual, start_station_id, end_station_id, started_at, ended_at
    FROM ${clean_trips}
)
SELECT reason AS verdict,
       count(*) AS rides,
       count(*) FILTER (member_casual = 'casual') / count(*) AS casual_share,
       count(*) FILTER (start_station_id = end_station_id) / count(*) AS same_station_share,
       quantile_disc(datediff('microsecond', started_at, ended_at) // 60000000, 0.5) AS median_minutes
FROM verdicts
GROUP BY reason
