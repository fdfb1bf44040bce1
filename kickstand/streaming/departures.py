"""Streaming jobs that aggregate the departures at each station by event time.

A record is late if its `received_at` is more than `MAX_DELAY` after its ride began. This depends
only on the record itself, so all on-time records are counted regardless of file arrival order.
"""

from datetime import timedelta

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import DataStreamWriter

from kickstand.functions.conditions import indicator
from kickstand.functions.rides import is_casual
from kickstand.functions.times import truncate_to_hour, time_bucket
from kickstand.operators.cleaning import clean
from kickstand.operators.timelines import label_runs
from kickstand.rules import STANDARD, CleaningOptions
from kickstand.schema import ORIGIN
from kickstand.sources.scratch import scratch_path
from kickstand.streaming.inputs import load_stream
from kickstand.streaming.job import RunningTotals

MAX_DELAY = timedelta(hours=24)
SESSION_GAP = timedelta(minutes=10)


class HourlyDepartures(RunningTotals):
    """Counts cleaned departures per station and hour, and writes late records to a side output."""

    def __init__(
        self, feed: DataFrame, target: str, options: CleaningOptions = STANDARD
    ) -> None:
        departures = _clean_on_time_departures(feed, options).select(
            truncate_to_hour("started_at").alias("hour_start"),
            ORIGIN,
            "rides",
            indicator(is_casual()).alias("casual_rides"),
        )
        super().__init__(departures, {"rides": F.sum, "casual_rides": F.sum}, target)
        self._late = feed.filter(_is_late())

    def writers(self) -> dict[str, DataStreamWriter]:
        return {**super().writers(), "late": self._append_to("late", self._late)}

    def late_records(self) -> DataFrame:
        """Return the raw records that arrived too late to be counted."""
        return self._read_appended("late", self._late)


class BusySpells(RunningTotals):
    """Finds sessions of two or more departures from a station, with gaps of at most `SESSION_GAP`.

    The stream aggregates per station and time bucket of that length; buckets are merged on read.
    Unlike with session windows, a session is visible while it is still open, a delayed record can
    merge two sessions, and a station that is never idle does not skew its records onto one task.
    """

    def __init__(
        self, feed: DataFrame, target: str, options: CleaningOptions = STANDARD
    ) -> None:
        departures = _clean_on_time_departures(feed, options).select(
            time_bucket("started_at", SESSION_GAP).alias("slot"),
            ORIGIN,
            F.col("started_at").alias("first_start"),
            F.col("started_at").alias("last_start"),
            "rides",
        )
        measures = {"first_start": F.min, "last_start": F.max, "rides": F.sum}
        super().__init__(departures, measures, target)

    def result(self) -> DataFrame:
        return (
            label_runs(super().result(), [ORIGIN], SESSION_GAP)
            .groupBy(ORIGIN, "run")
            .agg(
                F.min("first_start").alias("first_start"),
                F.max("last_start").alias("last_start"),
                F.sum("rides").alias("rides"),
            )
            .filter(F.col("rides") > 1)
            .drop("run")
        )


def _is_late() -> Column:
    return F.col("received_at") - F.col("started_at") > F.lit(MAX_DELAY)


def _clean_on_time_departures(feed: DataFrame, options: CleaningOptions) -> DataFrame:
    return clean(feed.filter(~_is_late()), options).withColumn("rides", F.lit(1))


def stream_hourly_departures(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count each station's departures per hour from the feed, up to the current hour."""
    feed = load_stream(spark, data_dir, "trip_feed")
    return HourlyDepartures(feed, scratch_path(spark, "hourly_departures")).run()


def stream_busy_spells(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find sessions of closely spaced departures at each station."""
    return BusySpells(
        load_stream(spark, data_dir, "trip_feed"), scratch_path(spark, "busy_spells")
    ).run()
