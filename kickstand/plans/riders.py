"""Compare casual riders and members by ride volume, timing, duration and distance.

A rider class is an unmodified value of `member_casual`, including null.
"""

from fractions import Fraction

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from kickstand.functions.aggregates import share_of_group_total, total
from kickstand.functions.rides import is_round_trip, is_weekend, ride_km
from kickstand.functions.times import (
    date_of,
    month_index,
    truncate_to_month,
    year_month,
)
from kickstand.operators.cleaning import clean
from kickstand.operators.joins import join_null_safe
from kickstand.operators.quantiles import continuous_medians, histogram, quantile
from kickstand.rules import WEEKDAY_LABELS
from kickstand.schema import MINUTES, TRIP_COLUMNS
from kickstand.sources.cleaned import load_cleaned
from kickstand.sources.exports import select_valid_rides, parse_lines
from kickstand.sources.inputs import load
from kickstand.sources.scratch import materialize

RIDER_CLASS = "member_casual"


def summarise_rider_classes(cleaned: DataFrame) -> DataFrame:
    """Compute ride counts, duration statistics, and weekend and round-trip shares per rider class.

    All metrics are derived from a single duration histogram, so the rides are scanned once.
    """
    durations = histogram(
        cleaned,
        [RIDER_CLASS],
        MINUTES,
        F.count_if(is_weekend()).alias("weekend"),
        F.count_if(is_round_trip()).alias("round_trips"),
    )
    frequency = F.col("frequency")
    minutes = F.col(MINUTES)
    class_minutes = F.sum(frequency * minutes).over(Window.partitionBy(RIDER_CLASS))
    ride_count = F.sum(frequency)
    sum_of_squares = F.sum(frequency * F.pow(minutes - F.col("mean_minutes"), 2))
    return (
        durations.withColumn(
            "mean_minutes", class_minutes.cast("double") / F.col("group_size")
        )
        .groupBy(RIDER_CLASS, "mean_minutes")
        .agg(
            ride_count.alias("rides"),
            F.sqrt(F.try_divide(sum_of_squares, ride_count - 1)).alias(
                "stddev_minutes"
            ),
            quantile(MINUTES).alias("median_minutes"),
            quantile(MINUTES, Fraction(9, 10)).alias("p90_minutes"),
            (F.sum("weekend") / ride_count).alias("weekend_share"),
            (F.sum("round_trips") / ride_count).alias("round_trip_share"),
        )
        .select(
            RIDER_CLASS,
            "rides",
            # This window is unpartitioned, but its input is only one row per rider class.
            share_of_group_total("rides").alias("ride_share"),
            *(f"{stat}_minutes" for stat in ("mean", "stddev", "median", "p90")),
            "weekend_share",
            "round_trip_share",
        )
    )


def aggregate_by_hour_of_week(cleaned: DataFrame) -> DataFrame:
    """Compute ride count and mean duration per rider class for all 168 hours of the week."""
    keys = [RIDER_CLASS, "day_of_week", "start_hour"]
    hourly_totals = cleaned.groupBy(*keys).agg(
        F.count("*").alias("rides"), F.sum(MINUTES).alias("minutes")
    )
    hour_entries = F.collect_list(
        F.struct(F.struct(*keys[1:]), F.struct("rides", "minutes"))
    )
    hour_stats = F.col("week")[F.struct(*keys[1:])]
    ride_count = F.coalesce(hour_stats["rides"], F.lit(0))
    return (
        hourly_totals.groupBy(RIDER_CLASS)
        .agg(
            F.map_from_entries(hour_entries).alias("week"),
            F.sum("rides").alias("class_rides"),
        )
        .withColumn("day_of_week", F.explode(F.lit(list(WEEKDAY_LABELS))))
        .withColumn("start_hour", F.explode(F.sequence(F.lit(0), F.lit(23))))
        .select(
            *keys,
            ride_count.alias("rides"),
            (ride_count / F.col("class_rides")).alias("class_share"),
            (hour_stats["minutes"].cast("double") / hour_stats["rides"]).alias(
                "mean_minutes"
            ),
        )
    )


def compute_monthly_trend(cleaned: DataFrame) -> DataFrame:
    """Count rides per month and rider class, with month-over-month and year-over-year ratios."""
    month_window = Window.partitionBy(RIDER_CLASS).orderBy(month_index("period"))
    ride_count = F.col("rides")
    return (
        cleaned.groupBy(truncate_to_month("started_at").alias("period"), RIDER_CLASS)
        .agg(F.count("*").alias("rides"))
        .select(
            year_month("period").alias("start_month"),
            RIDER_CLASS,
            ride_count,
            share_of_group_total("rides", "period").alias("month_share"),
            (
                ride_count / F.max(ride_count).over(month_window.rangeBetween(-1, -1))
            ).alias("month_ratio"),
            (
                ride_count / F.max(ride_count).over(month_window.rangeBetween(-12, -12))
            ).alias("year_ratio"),
        )
    )


def bin_durations(
    cleaned: DataFrame, bin_width: int = 5, last_bin: int = 120
) -> DataFrame:
    """Count rides per rider class in `bin_width`-minute bins; the bin at `last_bin` is open-ended."""
    bin_start = F.least(
        F.floor(F.floor(MINUTES) / bin_width) * bin_width, F.lit(last_bin)
    ).cast("int")
    class_window = Window.partitionBy(RIDER_CLASS)
    cumulative_rides = F.sum("rides").over(class_window.orderBy("from_minutes"))
    return (
        cleaned.groupBy(RIDER_CLASS, bin_start.alias("from_minutes"))
        .agg(F.count("*").alias("rides"))
        .withColumn("class_share", share_of_group_total("rides", RIDER_CLASS))
        .withColumn(
            "cumulative_share", cumulative_rides / F.sum("rides").over(class_window)
        )
    )


def compute_daily_trend(cleaned: DataFrame) -> DataFrame:
    """Count daily rides per rider class, zero-filling missing dates, with a 7-day rolling mean."""
    daily_counts = materialize(
        cleaned.groupBy(date_of("started_at").alias("ride_date"), RIDER_CLASS).agg(
            F.count("*").alias("rides")
        )
    )
    date_range = daily_counts.agg(
        F.sequence(F.min("ride_date"), F.max("ride_date"))
    ).scalar()
    classes = daily_counts.select(RIDER_CLASS).distinct().withColumn("span", date_range)
    date_spine = classes.select(F.explode("span").alias("ride_date"), RIDER_CLASS)
    date_window = Window.partitionBy(RIDER_CLASS).orderBy("ride_date")
    rolling_mean = F.avg("rides").over(date_window.rowsBetween(-6, 0))
    return (
        daily_counts.unionByName(date_spine, allowMissingColumns=True)
        .groupBy("ride_date", RIDER_CLASS)
        .agg(total("rides").alias("rides"))
        .select(
            "*",
            F.when(F.row_number().over(date_window) >= 7, rolling_mean).alias(
                "mean_7d"
            ),
            F.sum("rides").over(date_window).alias("running_rides"),
        )
    )


def profile_distances(cleaned: DataFrame) -> DataFrame:
    """Compute distance and speed statistics for one-way rides, per rider class and bike type."""
    keys = [RIDER_CLASS, "rideable_type"]
    ride_metrics = materialize(
        cleaned.withColumn("km", F.when(~is_round_trip(), ride_km())).select(
            *keys, "km", (F.col("km") / F.col(MINUTES) * 60).alias("kmh")
        )
    )
    totals = ride_metrics.groupBy(*keys).agg(
        F.count("*").alias("rides"),
        F.count("km").alias("measured_rides"),
        F.avg("km").alias("mean_km"),
    )
    medians = continuous_medians(
        ride_metrics.filter(F.isnotnull("km")), keys, ["km", "kmh"]
    )
    return join_null_safe(totals, medians, keys, "left")


def rider_class_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return one row of summary statistics per rider class."""
    return summarise_rider_classes(load_cleaned(spark, data_dir))


def weekday_hour_profile(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report each rider class's activity by day of week and hour."""
    return aggregate_by_hour_of_week(load_cleaned(spark, data_dir))


def monthly_rider_trend(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report monthly trends per rider class over the loaded year and the previous year's export."""
    exported = select_valid_rides(parse_lines(load(spark, data_dir, "trip_file_lines")))
    all_trips = load(spark, data_dir, "trips").unionByName(
        exported.select(*TRIP_COLUMNS)
    )
    return compute_monthly_trend(clean(all_trips))


def duration_histogram(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report each rider class's ride duration distribution in five-minute bins."""
    return bin_durations(load_cleaned(spark, data_dir))


def daily_rolling_rides(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return a gap-filled daily time series per rider class, with a 7-day rolling mean."""
    return compute_daily_trend(load_cleaned(spark, data_dir))


def ride_distance_profile(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compare ride distances and speeds by rider class and bike type."""
    return profile_distances(load_cleaned(spark, data_dir))
