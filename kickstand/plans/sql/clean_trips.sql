WITH rides AS (FROM trips)
FROM ${cleaned_rides}
