"""Data quality audits of the raw table: duplicates, nulls and rows affected by cleaning."""

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from kickstand.functions.aggregates import total, sum_if
from kickstand.functions.rides import audit_findings
from kickstand.operators import profiling
from kickstand.rules import STANDARD, CleaningOptions
from kickstand.schema import (
    COORDINATE_COLUMNS,
    NAME_COLUMNS,
    START,
    STATION_COLUMNS,
    TRIP_COLUMNS,
)
from kickstand.sources.inputs import load

NULL_COUNTERS = {f"{name}_count": name for name in TRIP_COLUMNS}


def audit(
    trips: DataFrame, options: CleaningOptions = STANDARD, count_nulls: bool = False
) -> DataFrame:
    """Return one row of audit counters, including the `NULL_COUNTERS` if `count_nulls` is set.

    A single scan groups the rides by all columns, so each check runs once per distinct row.
    """
    conditions = dict(audit_findings(options))
    if count_nulls:
        conditions |= {
            counter: F.isnull(name) for counter, name in NULL_COUNTERS.items()
        }
    row_counts = trips.groupBy(*TRIP_COLUMNS).count()
    return row_counts.agg(
        total("count").alias("total_rows"),
        F.count_if(F.col("count") > 1).alias("duplicate_groups"),
        *(
            sum_if(condition, "count").alias(name)
            for name, condition in conditions.items()
        ),
    )


def _get_audit_condition(name: str) -> Column:
    return dict(audit_findings())[name]


def audit_trips(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count duplicates, nulls, docked bikes, decorated names, service stations and short rides."""
    return audit(load(spark, data_dir, "trips"))


def duplicate_rows(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the duplicated raw rows with their occurrence counts."""
    return profiling.duplicate_rows(
        load(spark, data_dir, "trips"), TRIP_COLUMNS, "ride_id"
    )


def null_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count the nulls in every column."""
    return profiling.null_counts(load(spark, data_dir, "trips"), TRIP_COLUMNS)


def null_patterns(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report which station name, id and coordinate columns are null together."""
    trips = load(spark, data_dir, "trips")
    return profiling.null_patterns(trips, STATION_COLUMNS + COORDINATE_COLUMNS)


def null_pattern_sample(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return up to ten sample rows whose start station has an id but a null name."""
    trips = load(spark, data_dir, "trips")
    return profiling.null_pattern_sample(
        trips, null=[START.name], not_null=[START.id], limit=10
    )


def station_vocabulary(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count the occurrences of each raw station name, to help write name cleaning rules."""
    return profiling.value_counts(load(spark, data_dir, "trips"), NAME_COLUMNS)


def count_rows_with_nulls(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count the rides with a null station name, station id or end coordinate."""
    return profiling.count_where(
        load(spark, data_dir, "trips"), _get_audit_condition("rows_with_nulls")
    )


def count_category(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count the rides on docked bikes."""
    return profiling.count_where(
        load(spark, data_dir, "trips"), _get_audit_condition("docked_rows")
    )


def count_decorated_names(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count the rides with a station name that matches a name cleaning rule."""
    return profiling.count_where(
        load(spark, data_dir, "trips"), _get_audit_condition("decorated_rows")
    )


def count_service_stations(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count the rides that start or end at a test, repair or vaccination site."""
    return profiling.count_where(
        load(spark, data_dir, "trips"), _get_audit_condition("service_rows")
    )


def count_short_trips(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count the otherwise valid rides that last less than a minute."""
    return profiling.count_where(
        load(spark, data_dir, "trips"), _get_audit_condition("short_rows")
    )
