"""Streaming ingestion jobs: feed cleaning, export loading and deduplication."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import DataStreamWriter

from kickstand.operators.cleaning import clean
from kickstand.rules import STANDARD, CleaningOptions
from kickstand.schema import TRIP_COLUMNS
from kickstand.sources.exports import select_bad_lines, select_valid_rides, parse_lines
from kickstand.sources.scratch import scratch_path
from kickstand.streaming.change_log import ChangeLog
from kickstand.streaming.inputs import load_stream
from kickstand.streaming.job import LARGE_STATE_SETTINGS, StreamJob


class CleanFeed(StreamJob):
    """Appends every feed record that passes cleaning to the `rides` table."""

    def __init__(
        self, feed: DataFrame, target: str, options: CleaningOptions = STANDARD
    ) -> None:
        super().__init__(feed, target)
        self._rides = clean(feed, options)

    def writers(self) -> dict[str, DataStreamWriter]:
        return {"rides": self._append_to("rides", self._rides)}

    def result(self) -> DataFrame:
        return self._read_appended("rides", self._rides)


class CleanExports(CleanFeed):
    """Parses incoming export lines, appends the cleaned rides and quarantines bad lines.

    The lines come from a landing folder of CSV files (`read_export_stream`) or of line tables.
    """

    def __init__(
        self, lines: DataFrame, target: str, options: CleaningOptions = STANDARD
    ) -> None:
        parsed = parse_lines(lines.select("file_name", "line_text"))
        super().__init__(select_valid_rides(parsed), target, options)
        self._bad_lines = select_bad_lines(parsed)

    def writers(self) -> dict[str, DataStreamWriter]:
        return {
            **super().writers(),
            "quarantine": self._append_to("quarantine", self._bad_lines),
        }

    def quarantine(self) -> DataFrame:
        """Return the lines quarantined so far, with their source file and rejection reason."""
        return self._read_appended("quarantine", self._bad_lines)


class DropRepeats(StreamJob):
    """Stores each distinct ride record once, no matter how late its duplicates arrive.

    `dropDuplicates` would shuffle every duplicate of a record to one task. An aggregation combines
    them map-side, and a record is new if it has appeared in only one batch. With no watermark,
    the state retains every record. Older batches are compacted to avoid small files.
    """

    settings = LARGE_STATE_SETTINGS

    def __init__(self, feed: DataFrame, target: str) -> None:
        super().__init__(feed, target)
        # In a stream this is the batch's checkpointed start time, which is unchanged on replay.
        timestamped = feed.withColumn("batch_time", F.current_timestamp())
        self._first_seen = (
            timestamped.groupBy(*TRIP_COLUMNS)
            .agg((F.min("batch_time") == F.max("batch_time")).alias("is_new"))
            .filter("is_new")
            .drop("is_new")
        )
        self._log = ChangeLog(
            self.batches,
            "records",
            self._first_seen.schema,
            lambda df: df.hint("rebalance"),
        )

    def writers(self) -> dict[str, DataStreamWriter]:
        return {"records": self._publish_batches(self._first_seen, self._log.append)}

    def result(self) -> DataFrame:
        return self._log.entries(self._published("records"))


def stream_clean_trips(spark: SparkSession, data_dir: str) -> DataFrame:
    """Clean the incoming feed and append it to a table with exactly-once semantics."""
    return CleanFeed(
        load_stream(spark, data_dir, "trip_feed"), scratch_path(spark, "clean_feed")
    ).run()


def stream_trip_files(spark: SparkSession, data_dir: str) -> DataFrame:
    """Parse, clean and store incoming export lines with exactly-once semantics."""
    lines = load_stream(spark, data_dir, "trip_file_lines")
    return CleanExports(lines, scratch_path(spark, "clean_exports")).run()


def stream_drop_repeats(spark: SparkSession, data_dir: str) -> DataFrame:
    """Deduplicate the feed, emitting the first occurrence of each distinct record."""
    return DropRepeats(
        load_stream(spark, data_dir, "trip_feed"), scratch_path(spark, "distinct")
    ).run()
