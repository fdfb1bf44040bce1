WITH known AS (FROM ${raw_name_uses} WHERE name <> ''),
found AS (
    SELECT 'suffix' AS anchor, long.name[length(short.name) + 1:] AS affix, long.uses
    FROM known AS long JOIN known AS short ON starts_with(long.name, short.name)
    UNION ALL
    SELECT 'prefix', left(long.name, -length(short.name)), long.uses
    FROM known AS long JOIN known AS short ON ends_with(long.name, short.name)
)
SELECT anchor, affix, count(*) AS name_count, sum(uses)::BIGINT AS uses,
       (anchor, affix) = ('prefix', 'Public Rack - ')
           OR (anchor, affix) IN (SELECT (anchor, affix) FROM ${builtin_name_rules}) AS built_in
FROM found
WHERE length(affix) BETWEEN 1 AND 30
GROUP BY anchor, affix
HAVING count(*) >= 2
