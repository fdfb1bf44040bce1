"""Discretised features for cleaned rides, and the train/test split."""

from typing import NamedTuple

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from kickstand.functions.conditions import case_when
from kickstand.functions.rides import is_round_trip, is_weekend, ride_km
from kickstand.operators.reshape import compute_once

BIKE_TYPES = ("classic_bike", "electric_bike")
RIDER_CLASSES = ("member", "casual")


class Feature(NamedTuple):
    """A discrete ride feature, encoded as a non-null `level` from 0 to `size` - 1."""

    level: Column
    size: int

    def by(self, other: "Feature") -> "Feature":
        """Return the feature cross with `other`, which has one level per pair of input levels."""
        return Feature(self.level * other.size + other.level, self.size * other.size)


def binary_feature(condition: Column) -> Feature:
    """Encode a condition as 1 if it is true and 0 otherwise."""
    return Feature(F.when(condition, 1).otherwise(0), 2)


def categorical_feature(column: str, categories: tuple[str, ...]) -> Feature:
    """Encode each listed category as its own level, with one extra level for all other values."""
    cases = (
        (F.col(column) == category, level) for level, category in enumerate(categories)
    )
    return Feature(case_when(cases, otherwise=len(categories)), len(categories) + 1)


def binned_feature(value: Column, low: float, high: float, num_bins: int) -> Feature:
    """Bin a value into `num_bins` equal-width bins, plus underflow, overflow and null bins."""
    bin_index = F.width_bucket(value, F.lit(float(low)), F.lit(float(high)), num_bins)
    return Feature(F.coalesce(bin_index.cast("int"), F.lit(num_bins + 2)), num_bins + 3)


def hour_of_week() -> Feature:
    """Encode the start hour, with separate levels for weekdays and weekends."""
    return binary_feature(is_weekend()).by(Feature(F.col("start_hour"), 24))


def with_geometry(rides: DataFrame) -> DataFrame:
    """Add a `round_trip` flag, and the distance `km` for one-way rides with valid coordinates."""
    round_trip = is_round_trip()
    return compute_once(rides, round_trip=round_trip, km=F.when(~round_trip, ride_km()))


def split_by_day(
    rides: DataFrame, test_interval: int = 5
) -> tuple[DataFrame, DataFrame]:
    """Split rides into (train, test), holding out days of the month divisible by `test_interval`.

    Holding out whole days keeps duplicates and group rides from leaking across the split.
    """
    is_test = F.dayofmonth("started_at") % test_interval == 0
    return rides.filter(~is_test), rides.filter(is_test)
