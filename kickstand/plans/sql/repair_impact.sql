WITH repaired AS ${repair_trips},
stages AS (
    SELECT member_casual, if(coalesce(start_repair, end_repair) IS NULL, 'intact', 'repaired') AS stage
    FROM repaired
    UNION ALL
    SELECT member_casual, 'before' FROM ${clean_trips}
    UNION ALL
    SELECT member_casual, 'after' FROM (WITH rides AS (FROM repaired) FROM ${cleaned_rides})
)
SELECT member_casual,
       count(*) FILTER (stage IN ('intact', 'repaired')) AS raw_rows,
       count(*) FILTER (stage = 'repaired') AS repaired_rows,
       count(*) FILTER (stage = 'before') AS kept_before,
       count(*) FILTER (stage = 'after') AS kept_after
FROM stages
GROUP BY member_casual
