-- Each ride's latest feed record, if it passes cleaning.
WITH rides AS (
    FROM trip_feed
    WHERE ride_id IS NOT NULL
    QUALIFY row_number() OVER (PARTITION BY ride_id ORDER BY received_at DESC, record_id DESC) = 1
)
FROM ${cleaned_rides}
