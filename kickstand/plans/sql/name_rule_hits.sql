WITH hits AS (
    SELECT *, rule_no = min(rule_no) OVER (PARTITION BY name) AS fired
    FROM ${builtin_name_rules}
    LEFT JOIN ${raw_name_uses}
        ON if(anchor = 'prefix', starts_with(name, affix), ends_with(name, affix))
)
SELECT rule_no, affix,
       coalesce(sum(uses), 0)::BIGINT AS matched_uses,
       coalesce(sum(uses) FILTER (fired), 0)::BIGINT AS fired_uses,
       count(name) FILTER (fired) AS fired_names
FROM hits
GROUP BY ALL
