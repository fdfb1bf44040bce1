WITH RECURSIVE rules AS (SELECT *, dense_rank() OVER (ORDER BY pass_no) AS step FROM name_rules),
passes AS (
    SELECT station_name, uses, station_name AS final_name, 0 AS rules_fired, 0 AS done
    FROM ${cleaned_name_uses}
    UNION ALL
    SELECT station_name, uses, coalesce(stem, final_name), rules_fired + (stem IS NOT NULL)::INTEGER,
           done + 1
    FROM (
        SELECT passes.*, arg_min(CASE
            WHEN affix = '' THEN NULL
            WHEN anchor = 'suffix' AND ends_with(final_name, affix)
                THEN left(final_name, -length(affix))
            WHEN anchor = 'prefix' AND starts_with(final_name, affix)
                THEN final_name[length(affix) + 1:]
        END, rule_id) AS stem
        FROM passes JOIN rules ON step = done + 1
        GROUP BY ALL
    )
)
SELECT * EXCLUDE (done) FROM passes WHERE done = (SELECT count(DISTINCT pass_no) FROM name_rules)
