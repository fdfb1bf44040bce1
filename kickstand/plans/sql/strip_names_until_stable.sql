WITH RECURSIVE rules AS ${builtin_name_rules},
peeled AS (
    SELECT name AS station_name, uses, name AS stable_name, 0 AS rounds FROM ${raw_name_uses}
    UNION ALL
    SELECT station_name, uses, shorter, rounds + 1
    FROM (
        SELECT peeled.*, regexp_replace(coalesce(arg_min(
            if(anchor = 'prefix', stable_name[length(affix) + 1:], left(stable_name, -length(affix))),
            (anchor = 'prefix', -length(affix))
        ), stable_name), '^Public Rack - ', '') AS shorter
        FROM peeled LEFT JOIN rules
            ON if(anchor = 'prefix', starts_with(stable_name, affix), ends_with(stable_name, affix))
        GROUP BY station_name, uses, stable_name, rounds
    )
    WHERE shorter <> stable_name
)
FROM peeled QUALIFY rounds = max(rounds) OVER (PARTITION BY station_name)
