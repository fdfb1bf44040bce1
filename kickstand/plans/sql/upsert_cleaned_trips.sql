FROM ${clean_trips} ANTI JOIN trip_feed USING (ride_id)
UNION ALL BY NAME
SELECT * EXCLUDE (received_at) FROM ${latest_feed_cleaned}
