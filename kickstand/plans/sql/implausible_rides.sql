WITH timed AS (
    SELECT *, datediff('microsecond', started_at, ended_at) / 3.6e9 AS hours FROM ${measured_trips}
)
SELECT ride_id, started_at, ended_at,
       CASE
           WHEN hours < 0 THEN 'ends_before_start'
           WHEN hours > 24 THEN 'over_a_day'
           WHEN list_bool_or([
               p[1] + p[2] IS NOT NULL
               AND NOT (abs(p[1]) <= 90 AND abs(p[2]) <= 180 AND abs(p[1]) + abs(p[2]) > 0)
               FOR p IN [[start_lat, start_lng], [end_lat, end_lng]]
           ]) THEN 'bad_point'
           WHEN km / hours > 45 THEN 'too_fast'
       END AS problem,
       if(hours > 0, km / hours, NULL) AS speed_kmh
FROM timed
WHERE problem IS NOT NULL
