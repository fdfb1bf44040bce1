-- The cleaned feed records that arrived within 24 hours of their start.
FROM ${stream_clean_trips} WHERE received_at <= started_at + INTERVAL 24 HOURS
