WITH stages AS (
    SELECT member_casual,
           facts.located AS located,
           located AND facts.active AS active,
           active AND facts.named AND NOT facts.service AS regular,
           regular AND trip_duration_minutes > 1 AS cleaned
    FROM ${judged_trips}
)
SELECT member_casual,
       count(*) AS raw_rows,
       count(*) FILTER (located) AS located_rows,
       count(*) FILTER (active) AS active_rows,
       count(*) FILTER (regular) AS regular_rows,
       count(*) FILTER (cleaned) AS cleaned_rows,
       cleaned_rows / raw_rows AS kept_share
FROM stages
GROUP BY member_casual
