FROM (SELECT *, count(*) AS count FROM trips GROUP BY ALL)
WHERE count >= 2
ORDER BY ride_id NULLS LAST
