"""Table maintenance: upserts, incremental count refreshes, partition rebuilds and compaction."""

import re
from collections.abc import Collection
from math import ceil

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from kickstand.functions.aggregates import total, total_minutes
from kickstand.functions.conditions import any_null, case_when
from kickstand.functions.times import date_of
from kickstand.operators.cleaning import clean
from kickstand.plans.versions import get_latest_records
from kickstand.rules import AS_INTENDED, STANDARD, CleaningOptions
from kickstand.schema import ARRIVAL_ORDER, CLEANED_TABLE, NAME_COLUMNS, ORIGIN
from kickstand.sources.cleaned import load_cleaned
from kickstand.sources.inputs import load, load_trips_with_extra_columns
from kickstand.sources.monthly import TARGET_FILE_BYTES, MonthlyTable
from kickstand.sources.scratch import materialize, scratch_path
from kickstand.sources.tables import NumberedFolders, create_table, repartition_by_group

RECORDS_PER_TASK = 500_000

_COUNTER_COLUMNS = ("count_before", "removed_rows", "added_rows")


def upsert_feed(
    table: MonthlyTable, feed: DataFrame, options: CleaningOptions = STANDARD
) -> None:
    """Upsert the latest record for each ride in `feed` into `table`.

    A record that fails cleaning deletes its ride. Merged rows keep their `record_id`. Records
    older than one already merged for the same ride are skipped, so feed batches may arrive out of
    order or be replayed. Only the changes are written, and no stored rides are read.
    """
    version = table.version()
    arrival_key = F.struct(*ARRIVAL_ORDER)
    merged = table.merged_records(version).select(
        F.col("ride_id").alias("merged_ride"), arrival_key.alias("merged_arrival")
    )
    is_stale = (F.col("ride_id") == F.col("merged_ride")) & (
        arrival_key < F.col("merged_arrival")
    )
    updates = get_latest_records(feed).join(merged, is_stale, "anti")
    table.merge(updates, lambda df: clean(df, options).drop("received_at"), version)


def append_by_day(
    table: MonthlyTable,
    feed: DataFrame,
    options: CleaningOptions = STANDARD,
    records_per_task: int = RECORDS_PER_TASK,
) -> None:
    """Append the cleaned feed records to `table`, writing separate files per delivery date.

    A date with more than `records_per_task` records is split across multiple tasks.
    """
    delivery_date = date_of("received_at")
    tasks_by_date = {
        date: ceil(n / records_per_task)
        for date, n in feed.groupBy(delivery_date).count().collect()
    }
    if tasks_by_date:
        deliveries = repartition_by_group(
            clean(feed, options),
            delivery_date,
            tasks_by_date,
            F.xxhash64(*ARRIVAL_ORDER),
        )
        table.append(deliveries.drop(*ARRIVAL_ORDER), table.version())


def reclean_months(
    table: MonthlyTable,
    trips: DataFrame,
    months: Collection[str],
    options: CleaningOptions,
) -> None:
    """Overwrite the `months` (yyyy-MM) partitions of `table` with raw rides cleaned per `options`.

    Corrections merged into these months are overwritten too; merge the feed again to restore them.
    """
    invalid_months = [
        month for month in months if not re.fullmatch(r"\d{4}-(0[1-9]|1[0-2])", month)
    ]
    if invalid_months:
        raise ValueError(
            f"a month is written yyyy-MM, unlike {', '.join(invalid_months)}"
        )
    table.replace(months, clean(trips, options), table.version())


def summarise_months(table: MonthlyTable) -> DataFrame:
    """Return total rides, rides with a null station name and total minutes for each month."""
    return (
        table.read()
        .groupBy(table.MONTH)
        .agg(
            F.count("*").alias("rides"),
            F.count_if(any_null(NAME_COLUMNS)).alias("out_of_station_rides"),
            total_minutes(),
        )
    )


def write_station_counts(history: DataFrame, target: str) -> DataFrame:
    """Write cleaned historical ride counts per start station as the first version at `target`."""
    counts = _aggregate_station_counts(_to_counter_rows(history, "count_before"))
    return create_table(
        counts, NumberedFolders(history.sparkSession, target, "version")[0].path
    )


def refresh_counts(
    history: DataFrame,
    feed: DataFrame,
    target: str,
    options: CleaningOptions = STANDARD,
) -> DataFrame:
    """Update the counts at `target` with the rides removed and added by the feed to date.

    Only rides present in the feed are recounted. The delta is relative to the historical counts
    and replaces the previous delta, so the refresh is idempotent.
    """
    versions = NumberedFolders(feed.sparkSession, target, "version")
    next_version = versions.next_number()
    current_counts = feed.sparkSession.read.parquet(versions.latest().path)
    baseline = current_counts.filter(F.col("count_before") > 0).select(
        ORIGIN, "count_before"
    )
    latest_records = materialize(get_latest_records(feed))
    removed = _to_counter_rows(
        history.join(latest_records, "ride_id", "semi"), "removed_rows"
    )
    added = _to_counter_rows(clean(latest_records, options), "added_rows")
    counts = _aggregate_station_counts(
        removed.union(added).unionByName(baseline, allowMissingColumns=True)
    )
    return create_table(counts, versions[next_version].path)


def _to_counter_rows(cleaned: DataFrame, counter: str) -> DataFrame:
    return cleaned.select(
        ORIGIN, *(F.lit(int(name == counter)).alias(name) for name in _COUNTER_COLUMNS)
    )


def _aggregate_station_counts(counter_rows: DataFrame) -> DataFrame:
    before, removed, added = map(F.col, _COUNTER_COLUMNS)
    counts = counter_rows.groupBy(ORIGIN).agg(
        *(total(name).alias(name) for name in _COUNTER_COLUMNS)
    )
    return counts.withColumn("count_station", before - removed + added)


def _create_cleaned_table(spark: SparkSession, data_dir: str) -> MonthlyTable:
    table = MonthlyTable(spark, scratch_path(spark, CLEANED_TABLE))
    table.create(load_trips_with_extra_columns(spark, data_dir), clean)
    return table


def materialize_cleaned(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write the cleaned rides partitioned by month for merges and rebuilds, and read them back."""
    table = _create_cleaned_table(spark, data_dir)
    return table.read().drop(table.MONTH)


def upsert_cleaned_trips(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write the cleaned table, then apply the feed's inserts, updates and deletes."""
    table = _create_cleaned_table(spark, data_dir)
    upsert_feed(table, load(spark, data_dir, "trip_feed"))
    return table.read().drop(table.MONTH)


def refresh_station_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write the station counts, then refresh them with the feed's new and corrected rides."""
    history = load_cleaned(spark, data_dir)
    target = scratch_path(spark, "station_counts")
    write_station_counts(history, target)
    return refresh_counts(history, load(spark, data_dir, "trip_feed"), target)


def rebuild_months(
    spark: SparkSession, data_dir: str, months: Collection[str] = ("2023-06", "2023-07")
) -> DataFrame:
    """Write the cleaned table by month, then rebuild `months` with all four cleaning flags set."""
    table = _create_cleaned_table(spark, data_dir)
    reclean_months(table, load(spark, data_dir, "trips"), months, AS_INTENDED)
    return summarise_months(table)


def compact_cleaned_table(
    spark: SparkSession, data_dir: str, target_file_bytes: int = TARGET_FILE_BYTES
) -> DataFrame:
    """Write the cleaned table and its daily deliveries, then compact each month's small files."""
    table = _create_cleaned_table(spark, data_dir)
    append_by_day(table, load(spark, data_dir, "trip_feed"))
    table.compact(target_file_bytes)
    table.discard_own_superseded()
    file_counts = (
        (F.col(table.MONTH) == month, n)
        for month, (n, _) in table.month_files().items()
    )
    totals = summarise_months(table).drop("out_of_station_rides")
    return totals.withColumn("data_files", case_when(file_counts).cast("long"))
