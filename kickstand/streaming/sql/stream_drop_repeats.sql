SELECT DISTINCT * EXCLUDE (record_id, received_at) FROM trip_feed
