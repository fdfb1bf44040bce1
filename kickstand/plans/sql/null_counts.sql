SELECT count(*) - count(COLUMNS('(.+)')) AS '\1_count' FROM trips
