"""Sessionization and peak concurrency over event timelines.

Events are first aggregated into fixed-width time buckets in parallel. The number of rows then
sorted per key is bounded by the time range rather than by the key's event volume.
"""

from collections.abc import Sequence
from datetime import timedelta

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from kickstand.functions.conditions import is_true
from kickstand.functions.times import date_of, time_bucket

# Number of hash buckets per shuffle partition used to detect skewed timestamps.
_BUCKETS_PER_TASK = 16
# Up to this many events at one timestamp is too few to count as skew.
_FEW_EVENTS = 1000


def label_runs(
    buckets: DataFrame, keys: Sequence[str], max_gap: timedelta
) -> DataFrame:
    """Add a session number, `run`, that increments when the gap between events exceeds `max_gap`.

    `buckets` has one row per key and `time_bucket` of width `max_gap`, with its `first_start` and
    `last_start`. Events in a bucket always share a session, so only adjacent buckets are compared.
    """
    window = Window.partitionBy(*keys).orderBy("first_start")
    gap = F.col("first_start") - F.lag("last_start").over(window)
    flagged = buckets.withColumn("run", gap > F.lit(max_gap))
    return flagged.withColumn("run", F.count_if("run").over(window))


def daily_peaks(
    events: DataFrame, keys: Sequence[str], interval: timedelta
) -> DataFrame:
    """Compute the daily peak of the running count of starts minus ends.

    `events` has `side` and `event_time`; events with the same timestamp are applied together.
    Returns one row per key and `event_date`, with its `starts` and `ends`, the maximum `rise`
    above the day's opening count, and the earliest timestamp `peak_at` with that rise. The count
    is evaluated at midnight and after every event.

    Events are partitioned and sorted per key and time `interval`, whose length does not affect
    the result. Events at skewed timestamps are pre-aggregated before that shuffle.
    """
    daily_keys = [*keys, "event_date"]
    daily_df = _merge_interval_summaries(
        _aggregate_by_interval(events, keys, interval), daily_keys
    )
    midnight = F.col("event_date").cast("timestamp_ntz")
    peaks_at_midnight = (F.col("_first_event") > midnight) & (F.col("rise") <= 0)
    return daily_df.select(
        *daily_keys,
        "starts",
        "ends",
        F.when(peaks_at_midnight, 0).otherwise(F.col("rise")).alias("rise"),
        F.when(peaks_at_midnight, midnight)
        .otherwise(F.col("peak_at"))
        .alias("peak_at"),
    )


def _aggregate_by_interval(
    events: DataFrame, keys: Sequence[str], interval: timedelta
) -> DataFrame:
    """Aggregate events by key, date and time interval."""
    time_cols = {
        "event_date": date_of("peak_at"),
        "_stretch": time_bucket("peak_at", interval),
    }
    group_keys = [*keys, *time_cols]
    if not keys:
        # Without keys, every timestamp becomes hot as volume grows, so pre-aggregate all of them.
        summary_cols = {
            "rise": F.col("starts") - F.col("ends"),
            **time_cols,
            "_first_event": F.col("peak_at"),
        }
        return _merge_interval_summaries(
            _count_events_by_instant(events, keys).withColumns(summary_cols), group_keys
        )

    # Few events share both key and timestamp, so pre-aggregating them all is not worth a shuffle.
    is_skewed = _is_skewed_bucket(events)
    unskewed_events = events.filter(~is_skewed).select(
        *keys,
        F.col("event_time").alias("peak_at"),
        is_true(F.col("side") == "start").cast("long").alias("starts"),
        is_true(F.col("side") != "start").cast("long").alias("ends"),
    )
    window = Window.partitionBy(*group_keys).orderBy("peak_at")
    running_counts = (
        unskewed_events.union(_count_events_by_instant(events.filter(is_skewed), keys))
        # Add the time-derived columns after the shuffle to keep the shuffled rows narrow.
        .repartition(*keys, *time_cols.values())
        .withColumns(time_cols)
        .withColumn("rise", F.sum("starts").over(window) - F.sum("ends").over(window))
        .withColumn("_first_event", F.col("peak_at"))
    )
    return _summarise_levels(running_counts, group_keys)


def _count_events_by_instant(events: DataFrame, keys: Sequence[str]) -> DataFrame:
    """Count `starts` and `ends` per key and timestamp (`peak_at`)."""
    is_start = F.col("side") == "start"
    grouped = events.groupBy(*keys, F.col("event_time").alias("peak_at"))
    return grouped.agg(
        F.count_if(is_start).alias("starts"), F.count_if(~is_start).alias("ends")
    )


def _is_skewed_bucket(events: DataFrame) -> Column:
    """Return whether an event's timestamp hashes to a bucket over twice the average size."""
    num_partitions = int(events.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    num_buckets = num_partitions * _BUCKETS_PER_TASK
    bucket = F.pmod(F.xxhash64("event_time"), F.lit(num_buckets))
    bucket_sizes = dict(events.groupBy(bucket).count().collect())
    threshold = max(2 * sum(bucket_sizes.values()) / num_buckets, _FEW_EVENTS)
    return bucket.isin(
        [bucket_id for bucket_id, size in bucket_sizes.items() if size > threshold]
    )


def _merge_interval_summaries(summaries: DataFrame, keys: Sequence[str]) -> DataFrame:
    """Merge consecutive interval summaries into one summary per group, with the same metrics."""
    net_change = F.col("starts") - F.col("ends")
    offset = (
        F.sum(net_change).over(Window.partitionBy(*keys).orderBy("_first_event"))
        - net_change
    )
    return _summarise_levels(summaries.withColumn("rise", offset + F.col("rise")), keys)


def _summarise_levels(running_counts: DataFrame, keys: Sequence[str]) -> DataFrame:
    """Aggregate to one row per group. The input `rise` must be relative to the group's start."""
    return running_counts.groupBy(*keys).agg(
        F.sum("starts").alias("starts"),
        F.sum("ends").alias("ends"),
        F.max("rise").alias("rise"),
        F.min(F.struct(-F.col("rise"), "peak_at"))["peak_at"].alias("peak_at"),
        F.min("_first_event").alias("_first_event"),
    )
