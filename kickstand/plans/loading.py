"""Exactly-once ingestion of the monthly CSV exports and the feed's daily deliveries.

Each run adds one `load=N` directory to its target. The directory contains both the rows and their
load log and is published atomically, so the table and its log always stay consistent.
"""

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.types import DateType, LongType, StringType, StructType

from kickstand.functions.rides import passes_cleaning
from kickstand.functions.times import date_of
from kickstand.operators.cleaning import clean
from kickstand.rules import STANDARD, CleaningOptions
from kickstand.schema import LINE_SCHEMA, TRIP_SCHEMA
from kickstand.sources.exports import (
    LINE_STATUSES,
    select_bad_lines,
    select_valid_rides,
    parse_lines,
)
from kickstand.sources.inputs import load
from kickstand.sources.scratch import materialize, scratch_path
from kickstand.sources.tables import NumberedFolders

LOADED_RIDE_SCHEMA = StructType(
    [LINE_SCHEMA["file_name"], LINE_SCHEMA["line_no"], *TRIP_SCHEMA]
)
BAD_LINE_SCHEMA = StructType([*LINE_SCHEMA]).add("reason", StringType())
FILE_LOG_SCHEMA = StructType().add("file_name", StringType()).add("lines", LongType())
DELIVERY_LOG_SCHEMA = (
    StructType()
    .add("delivery_date", DateType())
    .add("received_rows", LongType())
    .add("appended_rows", LongType())
    .add("late_rows", LongType())
    .add("id_checksum", LongType())
)
_INGESTED_RECORD_SCHEMA = (
    StructType().add("delivery_date", DateType()).add("record_id", LongType())
)
_DELIVERY_COUNT_COLUMNS = ("received_rows", "appended_rows", "late_rows")


def count_lines_by_status(lines: DataFrame) -> DataFrame:
    """Return line counts by status and the range of ride start times for each export file."""
    status = F.col("status")
    valid_start_time = F.when(status == "good", F.col("started_at"))
    return (
        parse_lines(lines)
        .groupBy("file_name")
        .agg(
            F.count("*").alias("total_lines"),
            *(
                F.count_if(status == name).alias(f"{name}_lines")
                for name in LINE_STATUSES
            ),
            F.min_by(status == "header", "line_no").alias("starts_with_header"),
            F.min(valid_start_time).alias("first_start"),
            F.max(valid_start_time).alias("last_start"),
        )
    )


def load_exports(lines: DataFrame, target: str) -> DataFrame:
    """Ingest the files not yet in the load log at `target`, and return all loaded rides.

    Files are identified by name. Bad lines are quarantined and headers are skipped.
    """
    loads = NumberedFolders(lines.sparkSession, target, "load")
    load_number = loads.next_number()
    incoming_files = lines.groupBy("file_name").agg(F.count("*").alias("lines"))
    new_files = materialize(
        incoming_files.join(loads.read("log", FILE_LOG_SCHEMA), "file_name", "anti")
    )
    if not new_files.isEmpty():
        parsed = parse_lines(lines.join(new_files, "file_name", "semi"))
        with loads[load_number].publish() as staging:
            select_valid_rides(parsed).write.parquet((staging / "rides").path)
            select_bad_lines(parsed).write.parquet((staging / "quarantine").path)
            new_files.write.parquet((staging / "log").path)
    return loads.read("rides", LOADED_RIDE_SCHEMA)


def read_bad_lines(spark: SparkSession, target: str) -> DataFrame:
    """Read the lines quarantined by `load_exports` at `target`, with their rejection reasons."""
    return NumberedFolders(spark, target, "load").read("quarantine", BAD_LINE_SCHEMA)


def append_deliveries(
    feed: DataFrame, target: str, options: CleaningOptions = STANDARD
) -> DataFrame:
    """Clean and append the records not yet ingested into `target`, and return its load log.

    A delivery is all records received on one date. It may arrive in parts or be replayed. Record
    ids are compared individually only if their count or checksum differs from the log.
    """
    loads = NumberedFolders(feed.sparkSession, target, "load")
    load_number = loads.next_number()
    records = feed.withColumn("delivery_date", date_of("received_at"))
    control_totals = (
        F.count("*").alias("received_rows"),
        F.bit_xor(F.xxhash64("record_id")).alias("id_checksum"),
    )
    feed_totals = records.groupBy("delivery_date").agg(*control_totals)
    mismatches = feed_totals.join(
        _aggregate_delivery_log(loads), feed_totals.columns, "anti"
    ).collect()
    is_mismatched = F.col("delivery_date").isin(
        [row.delivery_date for row in mismatches]
    )
    ingested_ids = loads.read("receipts", _INGESTED_RECORD_SCHEMA).filter(is_mismatched)
    new_records = materialize(
        records.filter(is_mismatched).join(ingested_ids, "record_id", "anti")
    )
    if not new_records.isEmpty():
        is_valid = passes_cleaning(options)
        log_entries = new_records.groupBy("delivery_date").agg(
            *control_totals,
            F.count_if(is_valid).alias("appended_rows"),
            F.count_if(
                is_valid & (date_of("started_at") < F.col("delivery_date"))
            ).alias("late_rows"),
        )
        with loads[load_number].publish() as staging:
            clean(new_records, options).write.parquet((staging / "rides").path)
            new_records.select(*_INGESTED_RECORD_SCHEMA.names).write.parquet(
                (staging / "receipts").path
            )
            log_entries.write.parquet((staging / "log").path)
    # This window is unpartitioned, but its input is only one row per calendar date.
    stored_rows = F.sum("appended_rows").over(Window.orderBy("delivery_date"))
    return (
        _aggregate_delivery_log(loads)
        .drop("id_checksum")
        .withColumn("stored_rows", stored_rows)
    )


def _aggregate_delivery_log(loads: NumberedFolders) -> DataFrame:
    """Aggregate the log entries of all loads into one row per delivery date."""
    totals = (F.sum(name).alias(name) for name in _DELIVERY_COUNT_COLUMNS)
    log_by_date = loads.read("log", DELIVERY_LOG_SCHEMA).groupBy("delivery_date")
    return log_by_date.agg(*totals, F.bit_xor("id_checksum").alias("id_checksum"))


def read_delivered_records(spark: SparkSession, target: str) -> DataFrame:
    """Read the cleaned records written to `target` by `append_deliveries`."""
    return NumberedFolders(spark, target, "load").read("rides")


def validate_trip_files(spark: SparkSession, data_dir: str) -> DataFrame:
    """Validate the export files before loading by counting their lines by status."""
    return count_lines_by_status(load(spark, data_dir, "trip_file_lines"))


def load_trip_files(spark: SparkSession, data_dir: str) -> DataFrame:
    """Load the export files into one typed raw table, and quarantine their bad lines."""
    return load_exports(
        load(spark, data_dir, "trip_file_lines"), scratch_path(spark, "raw_trips")
    )


def append_feed_daily(spark: SparkSession, data_dir: str) -> DataFrame:
    """Append each day's cleaned feed records to a table exactly once, and return the load log."""
    return append_deliveries(
        load(spark, data_dir, "trip_feed"), scratch_path(spark, "deliveries")
    )
