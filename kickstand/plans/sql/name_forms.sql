-- Each distinct name of the caller's `names` after both passes, by first and by longest match.
WITH stems AS (
    SELECT name, rule_no, (anchor = 'prefix', -length(affix)) AS by_length,
           if(anchor = 'prefix', name[length(affix) + 1:], left(name, -length(affix))) AS stem
    FROM (SELECT DISTINCT name FROM names)
    LEFT JOIN ${builtin_name_rules}
        ON if(anchor = 'prefix', starts_with(name, affix), ends_with(name, affix))
)
SELECT name,
       coalesce(arg_min(stem, rule_no), name) AS first_2,
       coalesce(arg_min(stem, by_length), name) AS longest_2,
       regexp_replace(first_2, '^Public Rack - ', '') AS first_3,
       regexp_replace(longest_2, '^Public Rack - ', '') AS longest_3
FROM stems
GROUP BY name
