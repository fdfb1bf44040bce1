"""Anomaly detection for test, repair and faulty rides that remain after cleaning."""

import math
from dataclasses import dataclass
from fractions import Fraction

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from kickstand.functions.conditions import any_null, any_of, case_when, is_true
from kickstand.functions.geo import great_circle_km, is_valid_point
from kickstand.functions.times import elapsed_hours
from kickstand.models.features import BIKE_TYPES, RIDER_CLASSES, with_geometry
from kickstand.operators.profiling import value_counts
from kickstand.operators.quantiles import histogram, quantile
from kickstand.operators.reshape import compute_once, stack
from kickstand.rules import SERVICE_PATTERNS
from kickstand.schema import ENDS, NAME_COLUMNS, ROUTE, START, TIME_COLUMNS
from kickstand.sources.cleaned import load_cleaned
from kickstand.sources.scratch import materialize

# Upper bounds on the duration and speed of a plausible ride.
MAX_HOURS = 24
MAX_KMH = 45

_EXPECTED_CATEGORIES = {"rideable_type": BIKE_TYPES, "member_casual": RIDER_CLASSES}
# Minimum share of rides for an unlisted bike type or rider class to be treated as normal.
_ORDINARY_SHARE = 0.1
# Interquartile range of a normal distribution, in standard deviations.
_IQR_PER_STDDEV = 1.349
_MIN_SCALE = 0.25


@dataclass(frozen=True)
class Norms:
    """Baseline ride statistics. Medians and quartiles keep them robust to widespread faults.

    `traits` holds the median and scale of each log-transformed feature: ride duration, speed,
    and the distance of each endpoint from `town_centre`.
    """

    town_centre: tuple[float, float]
    traits: dict[str, tuple[float, float]]
    kinds: dict[str, list[str]]

    @classmethod
    def learn(cls, rides: DataFrame) -> "Norms":
        """Fit the baseline on all rides, including faulty ones."""
        coords = {
            name: F.when(is_valid_point(START.point), F.col(name))
            for name in START.point
        }
        coord_quartiles = _compute_quartiles(rides, coords)
        town_centre = tuple(
            coord_quartiles[name][1] if coord_quartiles else 0.0 for name in START.point
        )
        quartiles = _compute_quartiles(
            _with_distance_and_duration(rides), _log_features(town_centre)
        )
        feature_stats = {
            name: (median, max((q3 - q1) / _IQR_PER_STDDEV, _MIN_SCALE))
            for name, (q1, median, q3) in quartiles.items()
        }
        counts = materialize(value_counts(rides, list(_EXPECTED_CATEGORIES)))
        ride_count = counts.agg(F.sum("count") / len(_EXPECTED_CATEGORIES)).scalar()
        categories = {
            name: list(values) for name, values in _EXPECTED_CATEGORIES.items()
        }
        for name, value, _ in counts.filter(
            F.col("count") >= _ORDINARY_SHARE * ride_count
        ).collect():
            categories[name].append(value)
        return cls(town_centre, feature_stats, categories)


def score_anomalies(
    rides: DataFrame, baseline: Norms, threshold: float = 3.5
) -> DataFrame:
    """Return each ride's `anomaly_score`, its `is_anomaly` flag and, if flagged, a `reason`.

    The score is the highest one-sided robust z-score across the ride's features, ignoring missing
    ones. A score of `threshold` or more is an anomaly. Rule violations score at least `threshold`
    however common they are: an impossible duration, speed or position, an unknown bike type or
    rider class, or a variant of a service station name. The reason is the first feature to reach
    the threshold, with root causes checked before their downstream effects.
    """
    hours = F.col("hours")
    violations = {
        "service_name": _resembles_service_site(),
        **{
            f"{e.side}_position": ~any_null(e.point) & ~is_valid_point(e.point)
            for e in ENDS
        },
        "duration": (hours <= 0) | (hours > MAX_HOURS),
        "speed": F.col("km") > MAX_KMH * hours,
        "bike_and_rider": any_of(
            ~is_true(F.col(name).isin(values))
            for name, values in baseline.kinds.items()
        ),
    }
    scores = {
        name: F.when(cond, threshold).otherwise(0.0)
        for name, cond in violations.items()
    }
    features = _log_features(baseline.town_centre)
    for name, (median, scale) in baseline.traits.items():
        scores[name] = F.greatest(scores[name], (features[name] - median) / scale)
    max_score = F.greatest(*scores)
    return compute_once(_with_distance_and_duration(rides), **scores).select(
        "ride_id",
        *TIME_COLUMNS,
        *ROUTE,
        max_score.alias("anomaly_score"),
        (max_score >= threshold).alias("is_anomaly"),
        case_when((F.col(name) >= threshold, name) for name in scores).alias("reason"),
    )


def _with_distance_and_duration(rides: DataFrame) -> DataFrame:
    return compute_once(with_geometry(rides), hours=elapsed_hours(*TIME_COLUMNS))


def _log_features(town_centre: tuple[float, float]) -> dict[str, Column]:
    """Build the log-transformed features, which are null for missing or invalid inputs."""
    features = {"duration": F.log("hours"), "speed": F.log(F.try_divide("km", "hours"))}
    for end in ENDS:
        km = great_circle_km(*map(F.col, end.point), *map(F.lit, town_centre))
        features[f"{end.side}_position"] = F.when(
            is_valid_point(end.point), F.log1p(km)
        )
    return features


def _compute_quartiles(
    df: DataFrame, columns: dict[str, Column]
) -> dict[str, tuple[float, ...]]:
    """Compute the quartiles of each column that has finite values.

    Values are rounded to two decimal places to bound the histogram size.
    """
    records = ({"name": F.lit(name), "value": value} for name, value in columns.items())
    finite_df = df.select(stack(*records)).filter(F.abs("value") < math.inf)
    counts = histogram(
        finite_df.withColumn("value", F.rint(F.col("value") * 100)), ["name"], "value"
    )
    quartiles = (quantile("value", Fraction(q, 4)) / 100 for q in (1, 2, 3))
    return {row[0]: row[1:] for row in counts.groupBy("name").agg(*quartiles).collect()}


def _resembles_service_site() -> Column:
    """Check whether a service suffix appears anywhere in a station name, ignoring case."""
    suffixes = [pattern.strip("%").lower() for pattern in SERVICE_PATTERNS]
    return any_of(
        F.lower(name).contains(suffix) for name in NAME_COLUMNS for suffix in suffixes
    )


def trip_anomaly_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute an anomaly score for every cleaned ride and flag the outliers."""
    rides = load_cleaned(spark, data_dir)
    return score_anomalies(rides, Norms.learn(rides))
