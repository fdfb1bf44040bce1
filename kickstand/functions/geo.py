"""Geospatial expressions on a spherical Earth. A point is a (latitude, longitude) column pair."""

from functools import cache

from pyspark.sql import Column
from pyspark.sql import functions as F

from kickstand.functions.conditions import is_true

EARTH_RADIUS_KM = 6371.0

Point = tuple[str, str]


@cache
def is_valid_point(point: Point) -> Column:
    """Check that the coordinates are in range and not (0, 0), a failed GPS fix. Never null."""
    lat, lng = map(F.col, point)
    return is_true(
        lat.between(-90, 90) & lng.between(-180, 180) & ((lat != 0) | (lng != 0))
    )


def great_circle_km(
    lat_a: Column, lng_a: Column, lat_b: Column, lng_b: Column
) -> Column:
    """Compute the haversine distance between two points, assuming both are valid.

    Uses atan2 with the haversines to the second point and to its antipode, which sum to 1.
    The arcsine form would lose half of its significant digits for nearly antipodal points.
    """
    half_delta_lng = F.radians(lng_b - lng_a) / 2
    cos_product = F.cos(F.radians(lat_a)) * F.cos(F.radians(lat_b))
    hav = F.pow(F.sin(F.radians(lat_b - lat_a) / 2), 2) + cos_product * F.pow(
        F.sin(half_delta_lng), 2
    )
    hav_antipode = F.pow(F.sin(F.radians(lat_b + lat_a) / 2), 2) + cos_product * F.pow(
        F.cos(half_delta_lng), 2
    )
    return 2 * EARTH_RADIUS_KM * F.atan2(F.sqrt(hav), F.sqrt(hav_antipode))


def distance_km(a: Point, b: Point) -> Column:
    """Return the great-circle distance, or null if either point is invalid."""
    return F.when(
        is_valid_point(a) & is_valid_point(b), great_circle_km(*map(F.col, a + b))
    )


def grid_cell(point: Point, cells_per_degree: int) -> list[Column]:
    """Return the `lat_cell` and `lng_cell` grid indices of a valid point."""
    return [
        F.floor(F.col(coordinate) * cells_per_degree).cast("int").alias(name)
        for coordinate, name in zip(point, ("lat_cell", "lng_cell"))
    ]


def cartesian_km(point: Point) -> list[Column]:
    """Convert a valid point to Earth-centred x, y, z, avoiding antimeridian and pole edge cases."""
    lat, lng = map(F.radians, point)
    unit_vector = (F.cos(lat) * F.cos(lng), F.cos(lat) * F.sin(lng), F.sin(lat))
    return [EARTH_RADIUS_KM * component for component in unit_vector]
