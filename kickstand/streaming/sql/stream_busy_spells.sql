WITH marked AS (
    SELECT *, started_at > INTERVAL 10 MINUTES
           + lag(started_at) OVER (PARTITION BY start_station_name_3 ORDER BY started_at) AS after_pause
    FROM ${timely_feed_cleaned}
),
spells AS (
    SELECT *, count(*) FILTER (after_pause)
           OVER (PARTITION BY start_station_name_3 ORDER BY started_at) AS spell
    FROM marked
)
SELECT start_station_name_3, min(started_at) AS first_start, max(started_at) AS last_start,
       count(*) AS rides
FROM spells
GROUP BY start_station_name_3, spell
HAVING count(*) >= 2
