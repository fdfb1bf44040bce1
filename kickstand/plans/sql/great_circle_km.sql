-- The distance from the caller's (lat_a, lng_a) to its (lat_b, lng_b), if both are valid points.
CASE WHEN abs(lat_a) <= 90 AND abs(lng_a) <= 180 AND abs(lat_a) + abs(lng_a) > 0
      AND abs(lat_b) <= 90 AND abs(lng_b) <= 180 AND abs(lat_b) + abs(lng_b) > 0
THEN 2 * 6371 * atan2(
    sqrt(sin(radians(lat_b - lat_a) / 2) ** 2
        + cos(radians(lat_a)) * cos(radians(lat_b)) * sin(radians(lng_b - lng_a) / 2) ** 2),
    sqrt(sin(radians(lat_b + lat_a) / 2) ** 2
        + cos(radians(lat_a)) * cos(radians(lat_b)) * cos(radians(lng_b - lng_a) / 2) ** 2)
) END
