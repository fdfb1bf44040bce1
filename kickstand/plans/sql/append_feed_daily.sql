WITH received AS (
    SELECT received_at::DATE AS delivery_date, count(*) AS received_rows FROM trip_feed GROUP BY ALL
)
SELECT delivery_date, received_rows,
       count(record_id) AS appended_rows,
       count(*) FILTER (started_at < delivery_date) AS late_rows,
       sum(appended_rows) OVER (ORDER BY delivery_date)::BIGINT AS stored_rows
FROM received LEFT JOIN ${stream_clean_trips} ON received_at::DATE = delivery_date
GROUP BY delivery_date, received_rows
