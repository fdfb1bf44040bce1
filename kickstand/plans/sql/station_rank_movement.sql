WITH ranked AS (
    SELECT date_trunc('month', started_at) AS period, start_station_name_3, count(*) AS rides,
           rank() OVER (PARTITION BY period ORDER BY count(*) DESC)::INTEGER AS station_rank
    FROM ${clean_trips}
    GROUP BY period, start_station_name_3
)
SELECT strftime(this.period, '%Y-%m') AS start_month, this.* EXCLUDE (period),
       earlier.station_rank - this.station_rank AS places_gained
FROM ranked AS this
LEFT JOIN ranked AS earlier
    ON earlier.start_station_name_3 = this.start_station_name_3
   AND earlier.period + INTERVAL 1 MONTH = this.period
