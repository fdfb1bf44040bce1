-- The 27 built-in name rules in order of priority: 26 suffixes, then one prefix.
SELECT rule_no::INTEGER AS rule_no, if(rule_no = 27, 'prefix', 'suffix') AS anchor, affix
FROM unnest([
    '*', ' N', ' S', ' E', ' W', ' NW', ' SW', ' - W', ' - SE', ' - SW', ' - NW', ' - NE',
    ' - East', ' - West', ' - South', ' - North', ' - midblock', ' - midblock south',
    ' - south corner', ' - north corner', ' (NU)', ' (East)', ' (east)', ' (south)', ' (Temp)',
    ' (NEXT Apts)', 'City Rack - '
]) WITH ORDINALITY AS rules(affix, rule_no)
