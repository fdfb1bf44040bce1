"""Dashboard aggregates and extracts of the cleaned rides."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from kickstand.functions.aggregates import total_minutes
from kickstand.schema import ORIGIN
from kickstand.sources.cleaned import load_cleaned
from kickstand.sources.extracts import read_extract, write_extract
from kickstand.sources.scratch import scratch_path

CUBE_DIMENSIONS = ("member_casual", "rideable_type", "month", "day_of_week")
EXTRACT_KEYS = (
    "month",
    "day_of_week",
    "start_hour",
    ORIGIN,
    "rideable_type",
    "member_casual",
)


def cube_usage(cleaned: DataFrame) -> DataFrame:
    """Aggregate rides, minutes and distinct start stations for every subset of `CUBE_DIMENSIONS`.

    `rolled_up` is the grouping id bitmask, which distinguishes a subtotal from a null value.
    Rides are pre-aggregated per station, so only those totals are expanded to 16 grouping sets.
    """
    return (
        cleaned.groupBy(*CUBE_DIMENSIONS, ORIGIN)
        .agg(F.count("*").alias("rides"), total_minutes())
        .cube(*CUBE_DIMENSIONS)
        .agg(
            F.grouping_id().cast("int").alias("rolled_up"),
            F.sum("rides").alias("rides"),
            total_minutes("total_minutes"),
            F.count_distinct(ORIGIN).alias("start_stations"),
        )
        .select(
            "rolled_up", *CUBE_DIMENSIONS, "rides", "total_minutes", "start_stations"
        )
    )


def export_totals(cleaned: DataFrame, target: str) -> DataFrame:
    """Overwrite the CSV extract at `target` with totals per `EXTRACT_KEYS`, and read it back."""
    totals = cleaned.groupBy(*EXTRACT_KEYS).agg(
        F.count("*").alias("rides"), total_minutes()
    )
    write_extract(totals, target)
    return read_extract(cleaned.sparkSession, target, totals.schema)


def usage_cube(spark: SparkSession, data_dir: str) -> DataFrame:
    """Precompute subtotals for every combination of dashboard filters."""
    return cube_usage(load_cleaned(spark, data_dir))


def export_dashboard_extract(spark: SparkSession, data_dir: str) -> DataFrame:
    """Export the ride totals as a lossless CSV extract for a dashboard tool."""
    return export_totals(
        load_cleaned(spark, data_dir), scratch_path(spark, "dashboard_extract")
    )
