-- Each raw station name with its uses at either end.
SELECT name, count(*) AS uses FROM ${raw_ends} WHERE name IS NOT NULL GROUP BY name
