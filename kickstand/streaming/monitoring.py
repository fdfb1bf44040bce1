"""Streaming data quality monitors for the trip feed. Records may arrive out of order."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from kickstand.functions.conditions import indicator
from kickstand.functions.names import cleaned_name
from kickstand.functions.rides import audit_findings
from kickstand.functions.times import truncate_to_hour
from kickstand.operators.reshape import compute_once, ride_ends
from kickstand.rules import STANDARD, CleaningOptions
from kickstand.sources.inputs import load
from kickstand.sources.scratch import materialize, scratch_path
from kickstand.streaming.inputs import load_stream
from kickstand.streaming.job import RunningTotals


class HourlyAudit(RunningTotals):
    """Maintains running audit counts, grouped by the hour each record was received."""

    def __init__(
        self, feed: DataFrame, target: str, options: CleaningOptions = STANDARD
    ) -> None:
        counters = {"total_rows": F.lit(1)}
        counters |= {
            name: indicator(condition) for name, condition in audit_findings(options)
        }
        hour = truncate_to_hour("received_at").alias("received_hour")
        counters_df = feed.withColumns(counters).select(hour, *counters)
        super().__init__(counters_df, dict.fromkeys(counters, F.sum), target)


class NewStationNames(RunningTotals):
    """Counts the feed's raw station names, and reports those that are not in `known_names`.

    All names are aggregated and the anti join runs at read time. Each name is therefore joined
    once rather than per record, and the known names can change without resetting the stream.
    """

    def __init__(self, feed: DataFrame, target: str, known_names: DataFrame) -> None:
        occurrences_df = (
            ride_ends(feed, "raw_name", "received_at")
            .toDF("station_name", "first_received")
            .filter(F.isnotnull("station_name"))
            .withColumn("uses", F.lit(1))
        )
        super().__init__(
            occurrences_df, {"uses": F.sum, "first_received": F.min}, target
        )
        self._known_names = known_names

    def result(self) -> DataFrame:
        cleaned_columns = {"cleaned_name": cleaned_name("station_name")}
        known_cleaned_df = (
            compute_once(self._known_names, **cleaned_columns)
            .groupBy("cleaned_name")
            .count()
        )
        return (
            super()
            .result()
            .join(self._known_names, "station_name", "anti")
            .transform(compute_once, **cleaned_columns)
            .join(known_cleaned_df, "cleaned_name", "left")
            .withColumn("maps_to_known", F.isnotnull("count"))
            .select(
                "station_name",
                "uses",
                "first_received",
                "cleaned_name",
                "maps_to_known",
            )
        )


def known_station_names(trips: DataFrame, stations: DataFrame) -> DataFrame:
    """Return the distinct raw `station_name` values in the trip history and stations table."""
    names = stations.select("station_name").union(ride_ends(trips, "raw_name"))
    return materialize(names.dropna().distinct())


def stream_audit_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Incrementally compute hourly audit counts for the trip feed."""
    return HourlyAudit(
        load_stream(spark, data_dir, "trip_feed"), scratch_path(spark, "audit")
    ).run()


def stream_new_station_names(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report the feed's unknown station names, which may need new name cleaning rules."""
    known_names = known_station_names(
        load(spark, data_dir, "trips"), load(spark, data_dir, "stations")
    )
    feed = load_stream(spark, data_dir, "trip_feed")
    return NewStationNames(feed, scratch_path(spark, "new_names"), known_names).run()
