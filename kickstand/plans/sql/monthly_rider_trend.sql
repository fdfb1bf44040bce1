WITH months AS (
    SELECT date_trunc('month', started_at) AS period, member_casual, count(*) AS rides
    FROM ${both_years_cleaned}
    GROUP BY ALL
)
SELECT strftime(this.period, '%Y-%m') AS start_month, this.member_casual, this.rides,
       this.rides / sum(this.rides) OVER (PARTITION BY this.period) AS month_share,
       this.rides / last_month.rides AS month_ratio,
       this.rides / last_year.rides AS year_ratio
FROM months AS this
LEFT JOIN months AS last_month
    ON last_month.period + INTERVAL 1 MONTH = this.period
   AND last_month.member_casual IS NOT DISTINCT FROM this.member_casual
LEFT JOIN months AS last_year
    ON last_year.period + INTERVAL 1 YEAR = this.period
   AND last_year.member_casual IS NOT DISTINCT FROM this.member_casual
