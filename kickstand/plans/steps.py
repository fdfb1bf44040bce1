"""Individual steps of the cleaning pipeline, for inspecting the effect of each on the data.

Filter steps return the rides remaining after that filter. Derived columns are computed for all
raw rides, including those that cleaning drops.
"""

from dataclasses import replace

from pyspark.sql import DataFrame, SparkSession

from kickstand.functions.times import duration_minutes
from kickstand.operators import cleaning
from kickstand.operators.cleaning import (
    FILLED_COLUMNS,
    FIRST_PASS_COLUMNS,
    SECOND_PASS_COLUMNS,
    TIME_FIELDS,
)
from kickstand.rules import DOCKED_BIKE, SERVICE_PATTERNS, STANDARD
from kickstand.schema import MINUTES, NAME_COLUMNS, TIME_COLUMNS
from kickstand.sources.inputs import load_trips_with_extra_columns


def compare_name_passes(trips: DataFrame, longest_match: bool = False) -> DataFrame:
    """Return each ride's raw station names alongside the results of both cleaning passes."""
    normalized = cleaning.with_clean_names(
        trips, replace(STANDARD, longest_match=longest_match)
    )
    return normalized.select(
        "ride_id", *NAME_COLUMNS, *FIRST_PASS_COLUMNS, *SECOND_PASS_COLUMNS
    )


def derive_ride_time_fields(trips: DataFrame) -> DataFrame:
    """Return each ride's timestamps, calendar fields, and clock and elapsed durations."""
    elapsed = duration_minutes(*TIME_COLUMNS, "elapsed").alias("elapsed_minutes")
    return cleaning.with_time_fields(trips).select(
        "ride_id", *TIME_COLUMNS, *TIME_FIELDS, elapsed
    )


def scan_trips(spark: SparkSession, data_dir: str) -> DataFrame:
    """Read the raw rides and validate their schema."""
    return load_trips_with_extra_columns(spark, data_dir)


def require_endpoints(spark: SparkSession, data_dir: str) -> DataFrame:
    """Keep rides that have a station name, id or position at both ends."""
    return cleaning.require_endpoints(scan_trips(spark, data_dir))


def exclude_category(spark: SparkSession, data_dir: str) -> DataFrame:
    """Apply the endpoint filter, then drop rides with a docked or null bike type."""
    trips_with_endpoints = require_endpoints(spark, data_dir)
    return cleaning.exclude_category(trips_with_endpoints, "rideable_type", DOCKED_BIKE)


def exclude_service_stations(spark: SparkSession, data_dir: str) -> DataFrame:
    """Apply the earlier filters, then drop rides with a service station or a null station name."""
    filled = cleaning.fill_placeholder(exclude_category(spark, data_dir))
    return cleaning.exclude_like(filled, NAME_COLUMNS, SERVICE_PATTERNS)


def keep_out_of_station(spark: SparkSession, data_dir: str) -> DataFrame:
    """Drop docked bikes and service stations, but keep unnamed ends using the placeholder."""
    filled = cleaning.fill_placeholder(exclude_category(spark, data_dir))
    return cleaning.exclude_like(filled, NAME_COLUMNS, SERVICE_PATTERNS, keep_null=True)


def min_duration(spark: SparkSession, data_dir: str) -> DataFrame:
    """Run the full pipeline without writing; its last step drops rides of a minute or less."""
    return cleaning.clean(scan_trips(spark, data_dir))


def min_duration_inclusive(spark: SparkSession, data_dir: str) -> DataFrame:
    """Run the full pipeline, but keep rides of exactly one minute."""
    return cleaning.clean(
        scan_trips(spark, data_dir), replace(STANDARD, inclusive_minimum=True)
    )


def fill_placeholder(spark: SparkSession, data_dir: str) -> DataFrame:
    """Fill missing station names and ids with the placeholder."""
    return cleaning.fill_placeholder(scan_trips(spark, data_dir)).select(
        "ride_id", *FILLED_COLUMNS
    )


def strip_first_match(spark: SparkSession, data_dir: str) -> DataFrame:
    """Apply the first matching name rule to both station names."""
    return clean_station_names(spark, data_dir).select("ride_id", *FIRST_PASS_COLUMNS)


def strip_prefix(spark: SparkSession, data_dir: str) -> DataFrame:
    """Remove the public rack prefix after applying the name rules."""
    return clean_station_names(spark, data_dir).select("ride_id", *SECOND_PASS_COLUMNS)


def clean_station_names(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each ride's station names before and after each cleaning pass."""
    return compare_name_passes(scan_trips(spark, data_dir))


def strip_longest_match(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the station names before and after each pass, matching longer suffixes first."""
    return compare_name_passes(scan_trips(spark, data_dir), longest_match=True)


def trip_time_fields(spark: SparkSession, data_dir: str) -> DataFrame:
    """Derive each ride's weekday, month, hours, and clock and elapsed durations."""
    return derive_ride_time_fields(scan_trips(spark, data_dir))


def weekday_label(spark: SparkSession, data_dir: str) -> DataFrame:
    """Label the weekday on which each ride starts."""
    return trip_time_fields(spark, data_dir).select("ride_id", "day_of_week")


def month_label(spark: SparkSession, data_dir: str) -> DataFrame:
    """Label the month in which each ride starts."""
    return trip_time_fields(spark, data_dir).select("ride_id", "month")


def trip_hours(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the start and end hour of each ride."""
    return trip_time_fields(spark, data_dir).select("ride_id", "start_hour", "end_hour")


def clock_duration(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute ride durations from the time of day only, as standard cleaning does."""
    return trip_time_fields(spark, data_dir).select("ride_id", MINUTES)


def elapsed_duration(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute ride durations from the full timestamps, including the date."""
    time_fields = trip_time_fields(spark, data_dir)
    return time_fields.select("ride_id", time_fields["elapsed_minutes"].alias(MINUTES))
