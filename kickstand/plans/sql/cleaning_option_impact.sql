WITH variants AS (
    SELECT unnest([
        'default', 'keep_out_of_station', 'longest_match', 'elapsed_duration', 'inclusive_minimum',
        'all'
    ]) AS variant
),
verdicts AS (
    SELECT variant,
           if(variant IN ('elapsed_duration', 'all'), facts.elapsed, trip_duration_minutes) AS minutes,
           if(variant IN ('longest_match', 'all'), facts.start_forms.longest_3, start_station_name_3)
               AS station,
           facts.named AND trip_duration_minutes > 1 AS usual,
           (facts.named OR variant IN ('keep_out_of_station', 'all'))
               AND (minutes > 1 OR minutes = 1 AND variant IN ('inclusive_minimum', 'all')) AS kept
    FROM variants
    LEFT JOIN ${judged_trips} ON facts.located AND facts.active AND NOT facts.service
)
SELECT variant,
       count(*) FILTER (kept) AS rides,
       count(*) FILTER (kept AND NOT usual) AS gained,
       count(*) FILTER (usual AND NOT kept) AS lost,
       count(DISTINCT station) FILTER (kept) AS start_stations,
       coalesce(sum(minutes) FILTER (kept), 0)::DECIMAL(25, 2) AS total_minutes
FROM verdicts
GROUP BY variant
