-- Each cleaned station name with its uses at either end of the cleaned rides.
SELECT station_name, count(*) AS uses FROM ${cleaned_ends} GROUP BY station_name
