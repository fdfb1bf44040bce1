SELECT * EXCLUDE (facts)
FROM ${judged_trips}
WHERE facts.active AND facts.named AND NOT facts.service AND trip_duration_minutes >= 1
