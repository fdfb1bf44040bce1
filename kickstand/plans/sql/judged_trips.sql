-- The raw trip table with the columns and facts of cleaning.
WITH rides AS (FROM trips)
FROM ${judged_rides}
