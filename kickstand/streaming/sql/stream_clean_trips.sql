WITH rides AS (FROM trip_feed)
FROM ${cleaned_rides}
