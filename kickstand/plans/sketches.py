"""Approximate queries using mergeable sketches, where exact results would need a large shuffle."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from kickstand.functions.aggregates import total
from kickstand.functions.times import date_of, truncate_to_month, year_month
from kickstand.operators import bloom
from kickstand.operators.reshape import constant_rows, explode_trailing_days, stack
from kickstand.schema import (
    DESTINATION,
    MINUTES,
    MINUTES_TYPE,
    ORIGIN,
    ROUTE,
    STATION_COLUMNS,
)
from kickstand.sources.cleaned import load_cleaned
from kickstand.sources.inputs import load
from kickstand.sources.scratch import scratch_path
from kickstand.sources.tables import create_table

# HyperLogLog with 2**14 registers takes at most 16 kB and has a standard error of 0.8%.
_HLL_PRECISION = 14
# A percentile's rank error is at most the group size divided by this value.
_PERCENTILE_ACCURACY = 1000
# Number of intermediate groups that per-task frequent-items sketches are merged into first.
_MERGE_GROUPS = 512


def estimate_cardinalities(trips: DataFrame, columns: Sequence[str]) -> DataFrame:
    """Compute each column's non-null and approximate distinct counts, per start month and "all"."""
    monthly_sketches = trips.groupBy(
        truncate_to_month("started_at").alias("month")
    ).agg(
        *(F.count(name).alias(f"{name}_filled") for name in columns),
        *(_distinct_sketch(name).alias(f"{name}_sketch") for name in columns),
    )
    column_stats = (
        {
            "column_name": F.lit(c),
            "filled": F.col(f"{c}_filled"),
            "sketch": F.col(f"{c}_sketch"),
        }
        for c in columns
    )
    periods = F.array_compact(F.array(year_month("month"), F.lit("all")))
    keys = ["period", "column_name"]
    overall_rows = constant_rows(
        trips.sparkSession, keys, [("all", name) for name in columns]
    )
    return (
        monthly_sketches.withColumn("period", F.explode(periods))
        .select("period", stack(*column_stats))
        .unionByName(overall_rows, allowMissingColumns=True)
        .groupBy(*keys)
        .agg(
            total("filled").alias("filled_rows"),
            _estimate_distinct_count("sketch").alias("distinct_estimate"),
        )
    )


def estimate_percentiles(
    cleaned: DataFrame, percents: Sequence[int] = (50, 90, 99)
) -> DataFrame:
    """Estimate duration percentiles per start station and rider class."""
    keys = [ORIGIN, "member_casual"]
    fractions = [percent / 100 for percent in percents]
    estimates = F.percentile_approx(
        F.col(MINUTES).cast("double"), fractions, _PERCENTILE_ACCURACY
    )
    group_stats = cleaned.groupBy(*keys).agg(
        F.count("*").alias("rides"), estimates.alias("estimates")
    )
    percentiles = (
        F.col("estimates")[index].cast(MINUTES_TYPE).alias(f"p{percent}_minutes")
        for index, percent in enumerate(percents)
    )
    return group_stats.select(*keys, "rides", *percentiles)


def estimate_frequent_routes(
    cleaned: DataFrame, inverse_support: int = 1000
) -> DataFrame:
    """Find routes with more than 1 / `inverse_support` of all rides, using a frequent-items sketch.

    The sketch never underestimates, so there are no false negatives. It tracks enough routes to
    keep the overestimation error below half of the threshold.
    """
    # Sketch items must be primitive values. Prefixing the origin's length avoids key collisions.
    route_key = F.concat(F.length(ORIGIN).cast("string"), F.lit(":"), *ROUTE)
    max_items_tracked = F.lit(10 * inverse_support)
    merged_sketch = (
        cleaned.select(
            route_key.alias("route"),
            (F.spark_partition_id() % _MERGE_GROUPS).alias("part"),
        )
        .groupBy("part")
        .agg(
            F.call_function(
                "approx_top_k_accumulate", F.col("route"), max_items_tracked
            ).alias("sketch"),
            F.count("*").alias("rides"),
        )
        # Unlike a global aggregate, grouping by a constant returns no rows for empty input.
        .groupBy(F.lit(True))
        .agg(
            F.call_function(
                "approx_top_k_combine", F.col("sketch"), max_items_tracked
            ).alias("sketch"),
            F.sum("rides").alias("total_rides"),
        )
    )
    top_routes = F.call_function(
        "approx_top_k_estimate", F.col("sketch"), F.lit(2 * inverse_support)
    )
    origin_length, station_names = (F.split("item", ":", 2)[part] for part in (0, 1))
    return (
        merged_sketch.select(F.inline(top_routes), "total_rides")
        .filter(F.col("count") * inverse_support > F.col("total_rides"))
        .select(
            F.left(station_names, origin_length.cast("int")).alias(ORIGIN),
            F.substr(station_names, origin_length.cast("int") + 1).alias(DESTINATION),
            F.col("count").alias("rides_estimate"),
            "total_rides",
        )
    )


def write_daily_route_sketches(cleaned: DataFrame, target_path: str) -> DataFrame:
    """Write the ride count and a HyperLogLog sketch of routes for each date and rider class."""
    daily_groups = cleaned.groupBy(
        date_of("started_at").alias("ride_date"), "member_casual"
    )
    summaries = daily_groups.agg(
        F.count("*").alias("rides"), _distinct_sketch(*ROUTE).alias("routes")
    )
    return create_table(summaries, target_path)


def estimate_rolling_routes(summaries: DataFrame, window_days: int = 30) -> DataFrame:
    """Merge daily summaries into ride counts and distinct route estimates over a trailing window."""
    return (
        explode_trailing_days(summaries, "ride_date", window_days - 1)
        .groupBy("ride_date", "member_casual")
        .agg(
            F.sum("rides").alias(f"rides_{window_days}d"),
            _estimate_distinct_count("routes").alias("routes_estimate"),
            F.min("days_ago").alias("last_ridden"),
        )
        .filter(F.col("last_ridden") == 0)
        .drop("last_ridden")
    )


def write_ride_id_bloom_filter(trips: DataFrame, target_path: str) -> DataFrame:
    """Write a Bloom filter of the ride ids."""
    return create_table(bloom.build_bloom_filter(trips, "ride_id"), target_path)


def flag_maybe_known_rides(feed: DataFrame, bloom_filter: DataFrame) -> DataFrame:
    """Flag records that match the Bloom filter as `maybe_known`; the rest are definitely new."""
    return bloom.with_membership_flag(
        feed.select("record_id", "ride_id"), "ride_id", bloom_filter, "maybe_known"
    )


def _distinct_sketch(column: str, *other_columns: str) -> Column:
    """Build a HyperLogLog sketch, hashing values first because the sketch skips empty strings."""
    return F.hll_sketch_agg(
        F.when(F.isnotnull(column), F.xxhash64(column, *other_columns)), _HLL_PRECISION
    )


def _estimate_distinct_count(sketch_column: str) -> Column:
    return F.hll_sketch_estimate(F.hll_union_agg(sketch_column))


def approx_column_cardinality(spark: SparkSession, data_dir: str) -> DataFrame:
    """Profile the raw table cheaply with approximate distinct counts of its id and name columns."""
    return estimate_cardinalities(
        load(spark, data_dir, "trips"), ("ride_id", *STATION_COLUMNS)
    )


def approx_duration_percentiles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate p50, p90 and p99 ride durations per start station and rider class."""
    return estimate_percentiles(load_cleaned(spark, data_dir))


def approx_frequent_routes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find routes estimated to account for more than 0.1% of all rides."""
    return estimate_frequent_routes(load_cleaned(spark, data_dir))


def approx_rolling_route_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate each rider class's distinct route count over a trailing 30-day window."""
    target_path = scratch_path(spark, "daily_routes")
    return estimate_rolling_routes(
        write_daily_route_sketches(load_cleaned(spark, data_dir), target_path)
    )


def approx_known_rides(spark: SparkSession, data_dir: str) -> DataFrame:
    """Flag feed records whose ride id may already exist in history, without joining to history."""
    bloom_filter = write_ride_id_bloom_filter(
        load(spark, data_dir, "trips"), scratch_path(spark, "known_ids")
    )
    return flag_maybe_known_rides(load(spark, data_dir, "trip_feed"), bloom_filter)
