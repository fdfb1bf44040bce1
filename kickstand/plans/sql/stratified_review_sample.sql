WITH ids AS (
    SELECT DISTINCT strftime(started_at, '%Y-%m') AS start_month, member_casual, ride_id
    FROM ${clean_trips}
    WHERE ride_id IS NOT NULL
)
SELECT *, greatest(count(*) OVER (PARTITION BY start_month, member_casual) / 50, 1) AS weight
FROM ids
QUALIFY row_number() OVER (PARTITION BY start_month, member_casual ORDER BY sha256(ride_id)) <= 50
