SELECT side || '_station_name' AS "column", name AS value, count(*) AS count
FROM ${raw_ends}
GROUP BY ALL
