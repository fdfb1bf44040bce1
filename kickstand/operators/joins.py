"""Null-safe joins and nearest-neighbour spatial joins."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from kickstand.functions.geo import cartesian_km, great_circle_km, is_valid_point
from kickstand.sources.scratch import materialize

_POINT = ("lat", "lng")
_AXES = ("_x", "_y", "_z")


def join_null_safe(
    left: DataFrame, right: DataFrame, keys: Sequence[str], how: str = "inner"
) -> DataFrame:
    """Join on `keys` using null-safe equality, keeping the key columns from `left`."""
    right_keys = {key: f"_right_{key}" for key in keys}
    condition = [
        F.col(key).eqNullSafe(F.col(right_key)) for key, right_key in right_keys.items()
    ]
    return left.join(right.withColumnsRenamed(right_keys), condition, how).drop(
        *right_keys.values()
    )


class SiteIndex:
    """Spatial index for finding the `sites` (with `lat` and `lng`) within `radius_m` of a point.

    Each cell of a 3D grid lists the distinct site locations in that cell and its neighbours.
    A point joins to its own cell and filters that list, so points are never exploded or grouped.
    Unlike a lat/lng grid, a Cartesian grid also works at the poles and the antimeridian.
    """

    def __init__(self, sites: DataFrame, site_id: str, radius_m: float) -> None:
        self._site_id = site_id
        self._radius_m = radius_m
        cell_coords = (F.floor(km / (radius_m / 1000)) for km in cartesian_km(_POINT))
        self._cube = dict(zip(_AXES, cell_coords))

        valid_sites = sites.filter(is_valid_point(_POINT))
        locations = valid_sites.groupBy(*_POINT).agg(F.min(site_id).alias("id"))
        for axis, coord in self._cube.items():
            locations = locations.withColumn(
                axis, F.explode(F.sequence(coord - 1, coord + 1))
            )
        cell_sites = F.collect_list(F.struct("id", *_POINT)).alias("_sites")
        self._cubes = materialize(locations.groupBy(*_AXES).agg(cell_sites))

    def with_nearest(self, points: DataFrame) -> DataFrame:
        """Add the nearest site's id and `distance_m`, or nulls if no site is within the radius.

        Each point's `lat` and `lng` must be valid or null. Ties are broken by the smallest id.
        """
        nearest = self._look_up(points).withColumn("_nearest", F.array_min("_in_reach"))
        return nearest.select(
            *points.columns, f"_nearest.{self._site_id}", "_nearest.distance_m"
        )

    def with_all_in_reach(self, points: DataFrame, output_col: str) -> DataFrame:
        """Add an array of the site ids within the radius, keeping the smallest id per location."""
        ids = F.coalesce(f"_in_reach.{self._site_id}", F.array())
        return self._look_up(points).select(*points.columns, ids.alias(output_col))

    def _look_up(self, points: DataFrame) -> DataFrame:
        def compute_distance(site: Column) -> Column:
            metres = 1000 * great_circle_km(
                F.col("lat"), F.col("lng"), site["lat"], site["lng"]
            )
            return F.struct(metres.alias("distance_m"), site["id"].alias(self._site_id))

        distances = F.transform("_sites", compute_distance)
        within_radius = F.filter(
            distances, lambda site: site["distance_m"] <= self._radius_m
        )
        joined = points.withColumns(self._cube).join(self._cubes, list(_AXES), "left")
        return joined.withColumn("_in_reach", within_radius)
