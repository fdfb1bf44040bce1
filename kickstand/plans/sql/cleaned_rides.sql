-- The caller's `rides` after standard cleaning.
SELECT * EXCLUDE (facts)
FROM ${judged_rides}
WHERE facts.active AND facts.named AND NOT facts.service AND trip_duration_minutes > 1
