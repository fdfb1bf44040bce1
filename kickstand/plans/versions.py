"""Conflict detection, deduplication and version history for rides with multiple records."""

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from kickstand.functions.conditions import matching_condition_names
from kickstand.operators.bloom import split_by_bloom_filter
from kickstand.operators.ordered import (
    LONG_GROUP_ROWS,
    split_long_groups,
    with_previous_value,
    with_running_totals,
)
from kickstand.operators.ranking import latest_per_key
from kickstand.schema import ARRIVAL_ORDER, TRIP_COLUMNS
from kickstand.sources.inputs import load
from kickstand.sources.scratch import materialize

_NON_KEY_COLUMNS = tuple(name for name in TRIP_COLUMNS if name != "ride_id")


def get_latest_records(feed: DataFrame, *measures: Column) -> DataFrame:
    """Return the latest record received for each ride, dropping records with a null ride id."""
    return latest_per_key(
        feed.filter(F.isnotnull("ride_id")), ["ride_id"], ARRIVAL_ORDER, *measures
    )


def find_conflicts(trips: DataFrame) -> DataFrame:
    """Return the ride ids that have conflicting rows, with the columns that differ.

    An id-only scan finds the few duplicate ids, and only their rows are compared.
    """

    def has_conflict(column: str) -> Column:
        return F.count(column).between(1, F.count("*") - 1) | (
            F.min(column) != F.max(column)
        )

    id_counts = trips.groupBy("ride_id").count()
    return (
        trips.join(
            materialize(id_counts.filter(F.col("count") > 1).select("ride_id")),
            "ride_id",
            "semi",
        )
        .groupBy(*TRIP_COLUMNS)
        .count()
        .groupBy("ride_id")
        .agg(
            F.sum("count").alias("row_count"),
            F.count("*").alias("versions"),
            matching_condition_names(
                {name: has_conflict(name) for name in _NON_KEY_COLUMNS}
            ).alias("differing_columns"),
        )
        .filter(F.col("versions") > 1)
    )


def deduplicate_by_completeness(trips: DataFrame) -> DataFrame:
    """Keep the row with the fewest nulls per ride, with the input row count in `source_rows`.

    Ties are broken by ascending column values. Rows with a null id cannot be matched to a ride,
    so only their exact duplicates are merged.

    A scan of the hashed ids finds the duplicates. Only rows that match a Bloom filter of those
    hashes are shuffled and compared; all other rows are already unique.
    """
    # All null ids share one hash. As with a hash collision, this only adds candidate rows.
    hashed_trips = trips.select(*TRIP_COLUMNS, F.xxhash64("ride_id").alias("id_hash"))
    hash_counts = hashed_trips.groupBy("id_hash").count()
    duplicate_hashes = materialize(
        hash_counts.filter(F.col("count") > 1).select("id_hash")
    )
    candidates, unique_trips = split_by_bloom_filter(
        hashed_trips, duplicate_hashes, "id_hash"
    )
    unique_trips = unique_trips.select(
        *TRIP_COLUMNS, F.lit(1).cast("long").alias("source_rows")
    )
    return unique_trips.union(_select_most_complete_rows(candidates))


def _select_most_complete_rows(trips: DataFrame) -> DataFrame:
    non_key_values = F.struct(*_NON_KEY_COLUMNS)
    null_count = sum(F.isnull(name).cast("int") for name in _NON_KEY_COLUMNS)
    nulls_last_keys = (
        key for name in _NON_KEY_COLUMNS for key in (F.isnull(name), F.col(name))
    )
    return (
        trips.groupBy("ride_id", F.when(F.isnull("ride_id"), non_key_values))
        .agg(
            F.min(F.struct(null_count, *nulls_last_keys)).alias("best"),
            F.count("*").alias("source_rows"),
        )
        .select(
            "ride_id", *(f"best.{name}" for name in _NON_KEY_COLUMNS), "source_rows"
        )
    )


def build_version_history(
    feed: DataFrame, max_rows: int = LONG_GROUP_ROWS
) -> DataFrame:
    """Build an SCD Type 2 ride history with each version's validity period and changed columns.

    A ride with more than `max_rows` records is split across multiple tasks.
    """
    keys = ["ride_id"]
    records = split_long_groups(
        feed.dropna(subset=keys), "ride_id", ARRIVAL_ORDER, max_rows
    )
    records = with_previous_value(
        records, keys, ARRIVAL_ORDER, "before", F.struct(*_NON_KEY_COLUMNS)
    )
    changed_columns = matching_condition_names(
        {name: ~F.equal_null(name, f"before.{name}") for name in _NON_KEY_COLUMNS}
    )
    is_first = F.isnull("before")
    records = records.withColumn(
        "changed_columns", F.when(is_first, "").otherwise(changed_columns)
    )
    records = records.withColumn("opens", is_first | (F.col("changed_columns") != ""))
    records = with_running_totals(
        records.drop("before", *_NON_KEY_COLUMNS),
        keys,
        ARRIVAL_ORDER,
        {"own": F.col("opens").cast("int")},
    )

    # A record that starts a version is also exploded into the previous one to set its `valid_to`.
    closes_previous = F.col("opens") & (F.col("own") > 1)
    affected_versions = F.sequence(
        F.col("own") - closes_previous.cast("int"), F.col("own")
    ).cast("array<int>")
    is_own_version = F.col("version_no") == F.col("own")

    def get_first_record_value(column: str) -> Column:
        return F.max(F.when(is_own_version & F.col("opens"), F.col(column)))

    return (
        records.withColumn("version_no", F.explode(affected_versions))
        .groupBy("ride_id", "version_no")
        .agg(
            get_first_record_value("record_id").alias("record_id"),
            get_first_record_value("received_at").alias("valid_from"),
            F.max(F.when(~is_own_version, F.col("received_at"))).alias("valid_to"),
            F.count_if(is_own_version).alias("records"),
            get_first_record_value("changed_columns").alias("changed_columns"),
        )
    )


def conflicting_ride_ids(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find ride ids with conflicting rows, which an exact-duplicate check would miss."""
    return find_conflicts(load(spark, data_dir, "trips"))


def dedupe_rides(spark: SparkSession, data_dir: str) -> DataFrame:
    """Keep the most complete row of each ride."""
    return deduplicate_by_completeness(load(spark, data_dir, "trips"))


def ride_version_history(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build a version history for each ride from the corrections in the feed."""
    return build_version_history(load(spark, data_dir, "trip_feed"))
