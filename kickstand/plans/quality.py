"""Data quality monitoring: daily anomalies, feed drift and suspect rides that pass cleaning."""

from decimal import Decimal
from fractions import Fraction

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from kickstand.functions.aggregates import sum_if
from kickstand.functions.conditions import any_null, any_of, case_when, is_true
from kickstand.functions.geo import is_valid_point
from kickstand.functions.rides import passes_cleaning, ride_km
from kickstand.functions.times import date_of, elapsed_hours, year_month
from kickstand.operators.joins import join_null_safe
from kickstand.operators.profiling import value_counts
from kickstand.operators.quantiles import histogram, quantile
from kickstand.operators.ranking import top_per_group
from kickstand.operators.reshape import (
    compute_once,
    constant_rows,
    explode_trailing_days,
)
from kickstand.schema import (
    ENDS,
    MINUTES,
    MINUTES_TYPE,
    NAME_COLUMNS,
    ROUTE,
    TIME_COLUMNS,
)
from kickstand.sources.cleaned import load_cleaned
from kickstand.sources.inputs import load
from kickstand.sources.scratch import materialize

DRIFT_COLUMNS = ("rideable_type", "member_casual", *NAME_COLUMNS)


def flag_drop_rate_anomalies(
    trips: DataFrame, baseline_days: int = 28, alert_factor: Fraction = Fraction(3, 2)
) -> DataFrame:
    """Compute daily drop rates and set `alert` on those above `alert_factor` times the baseline."""
    daily_counts = (
        trips.filter(F.isnotnull("started_at"))
        .groupBy(date_of("started_at").alias("ride_date"))
        .agg(
            F.count("*").alias("rides"), F.count_if(~passes_cleaning()).alias("dropped")
        )
    )
    is_current_day = F.col("days_ago") == 0
    counts_with_baseline = (
        explode_trailing_days(daily_counts, "ride_date", baseline_days)
        .groupBy("ride_date")
        .agg(
            sum_if(is_current_day, "rides").alias("rides"),
            sum_if(is_current_day, "dropped").alias("dropped_rides"),
            sum_if(~is_current_day, "rides").alias("earlier_rides"),
            sum_if(~is_current_day, "dropped").alias("earlier_dropped"),
        )
    )

    def multiply_as_decimal(left: str, right: str, multiplier: int) -> Column:
        return F.col(left).cast("decimal(19,0)") * F.col(right) * multiplier

    observed = multiply_as_decimal(
        "dropped_rides", "earlier_rides", alert_factor.denominator
    )
    threshold = multiply_as_decimal("earlier_dropped", "rides", alert_factor.numerator)
    return counts_with_baseline.filter(F.col("rides") > 0).select(
        "ride_date",
        "rides",
        "dropped_rides",
        F.try_divide("dropped_rides", "rides").alias("drop_rate"),
        F.try_divide("earlier_dropped", "earlier_rides").alias("baseline_rate"),
        is_true(observed > threshold).alias("alert"),
    )


def measure_drift(
    history: DataFrame, feed: DataFrame, columns: tuple[str, ...] = DRIFT_COLUMNS
) -> DataFrame:
    """Compare feed to history per string column: new value counts and total variation `distance`."""
    history_count = F.col("old")
    feed_count = F.col("new")
    all_columns = constant_rows(
        history.sparkSession, ["column"], [(name,) for name in columns]
    )
    counts = (
        value_counts(history, columns)
        .withColumnRenamed("count", "old")
        .unionByName(
            value_counts(feed, columns).withColumnRenamed("count", "new"), True
        )
        .unionByName(all_columns, allowMissingColumns=True)
        .fillna(0, ["old", "new"])
        .groupBy("column", "value")
        .agg(F.sum(history_count).alias("old"), F.sum(feed_count).alias("new"))
    )
    history_share = F.try_divide(history_count, history.groupBy().count().scalar())
    feed_share = F.try_divide(feed_count, feed.groupBy().count().scalar())
    return (
        counts.withColumn("shift", F.abs(history_share - feed_share))
        .groupBy(F.col("column").alias("column_name"))
        .agg(
            F.count_if(history_count > 0).alias("history_values"),
            F.count_if(feed_count > 0).alias("feed_values"),
            F.count_if((history_count == 0) & (feed_count > 0)).alias("new_values"),
            sum_if(history_count == 0, "new").alias("new_value_rows"),
            F.when(F.sum("shift") > 2, 1.0)
            .otherwise(F.sum("shift") / 2)
            .alias("distance"),
        )
    )


def find_duration_outliers(cleaned: DataFrame, min_rides: int = 10) -> DataFrame:
    """Find rides above their route's upper Tukey fence, on routes with at least `min_rides`."""
    q1, q3 = F.col("q1_minutes"), F.col("q3_minutes")
    # Durations have two decimal places, so flooring the fence to match does not affect comparisons.
    upper_fence = F.floor(q3 + (q3 - q1) * Decimal("1.5"), 2).cast(MINUTES_TYPE)
    quartiles = (
        histogram(cleaned, ROUTE, MINUTES)
        .filter(F.col("group_size") >= min_rides)
        .groupBy(*ROUTE)
        .agg(
            quantile(MINUTES, Fraction(1, 4)).alias("q1_minutes"),
            quantile(MINUTES, Fraction(3, 4)).alias("q3_minutes"),
            F.max(MINUTES).alias("longest"),
        )
        .withColumn("fence", upper_fence)
        .filter(F.col("longest") > F.col("fence"))
    )
    outliers = cleaned.join(materialize(quartiles), list(ROUTE)).filter(
        F.col(MINUTES) > F.col("fence")
    )
    return outliers.select("ride_id", "started_at", *ROUTE, MINUTES, q1, q3)


def find_implausible_rides(
    cleaned: DataFrame, max_hours: float = 24, max_kmh: float = 45
) -> DataFrame:
    """Find rides with implausible times or coordinates. `problem` names the first failed check."""
    hours = F.col("hours")
    speed = F.when(hours > 0, F.try_divide("km", hours))
    has_invalid_point = any_of(
        ~any_null(end.point) & ~is_valid_point(end.point) for end in ENDS
    )
    problem = case_when(
        [
            (hours < 0, "ends_before_start"),
            (hours > max_hours, "over_a_day"),
            (has_invalid_point, "bad_point"),
            (speed > max_kmh, "too_fast"),
        ]
    )
    checked_rides = compute_once(
        cleaned, hours=elapsed_hours(*TIME_COLUMNS), km=ride_km()
    ).select(
        "ride_id", *TIME_COLUMNS, problem.alias("problem"), speed.alias("speed_kmh")
    )
    return checked_rides.filter(F.isnotnull("problem"))


def sample_ride_ids(cleaned: DataFrame, per_stratum: int = 50) -> DataFrame:
    """Sample ride ids by lowest SHA-256 per month and rider class, adding a sampling `weight`."""
    stratum_keys = ["start_month", "member_casual"]
    ride_ids = (
        cleaned.filter(F.isnotnull("ride_id"))
        .select(
            year_month("started_at").alias("start_month"), "member_casual", "ride_id"
        )
        .distinct()
    )
    sample = top_per_group(
        ride_ids, stratum_keys, [F.sha2("ride_id", 256)], per_stratum, "draw"
    )
    weight = F.col("count") / F.least("count", F.lit(per_stratum))
    sample_with_counts = join_null_safe(
        sample, ride_ids.groupBy(*stratum_keys).count(), stratum_keys
    )
    return sample_with_counts.select(*stratum_keys, "ride_id", weight.alias("weight"))


def daily_quality_alerts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Flag days whose cleaning drop rate is well above that of the previous four weeks."""
    return flag_drop_rate_anomalies(load(spark, data_dir, "trips"))


def feed_drift(spark: SparkSession, data_dir: str) -> DataFrame:
    """Measure the feed's drift from the historical data that the rules were written for."""
    return measure_drift(
        load(spark, data_dir, "trips"), load(spark, data_dir, "trip_feed")
    )


def duration_outliers(spark: SparkSession, data_dir: str) -> DataFrame:
    """List the cleaned rides that are unusually slow for their route."""
    return find_duration_outliers(load_cleaned(spark, data_dir))


def implausible_rides(spark: SparkSession, data_dir: str) -> DataFrame:
    """List cleaned rides with negative or over-24h durations, bad coordinates or excessive speed."""
    return find_implausible_rides(load_cleaned(spark, data_dir))


def stratified_review_sample(spark: SparkSession, data_dir: str) -> DataFrame:
    """Draw a deterministic sample of 50 rides per month and rider class for manual review."""
    return sample_ride_ids(load_cleaned(spark, data_dir))
