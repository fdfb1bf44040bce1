"""Helpers for removing document spans, given as zero-based, half-open [`start`, `end`) ranges."""

from collections.abc import Callable

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from kickstand.llm.documents import join_document_results, document_key
from kickstand.sources.scratch import materialize


def with_removed_spans(docs: DataFrame, spans: DataFrame) -> DataFrame:
    """Add `removed`, each document's merged `spans`, and `n_removed`, their total length.

    `spans` has the document `key`, `start` and `end`. Spans may overlap, be adjacent or repeat.
    """
    window_spec = Window.partitionBy("key").orderBy("start")
    prev_max_end = F.max("end").over(
        window_spec.rowsBetween(Window.unboundedPreceding, -1)
    )
    merged_spans = (
        spans.groupBy("key", "start")
        .agg(F.max("end").alias("end"))
        .withColumn("follows_gap", F.col("start") > prev_max_end)
        .withColumn("run", F.count_if("follows_gap").over(window_spec))
        .groupBy("key", "run")
        .agg(F.min("start").alias("start"), F.max("end").alias("end"))
        .groupBy("key")
        .agg(
            F.sort_array(F.collect_list(F.struct("start", "end"))).alias("removed"),
            F.sum(F.col("end") - F.col("start")).alias("n_removed"),
        )
    )
    return join_document_results(
        docs, document_key(), materialize(merged_spans)
    ).withColumns(
        {
            "removed": F.coalesce("removed", F.array()),
            "n_removed": F.coalesce("n_removed", F.lit(0)),
        }
    )


def retained_segments(
    total_length: Column, slice_fn: Callable[[Column, Column], Column]
) -> Column:
    """Return an array of `slice_fn(1-based position, length)` for each range outside `removed`."""
    starts = F.array_prepend("removed.end", 0)
    ends = F.array_append("removed.start", total_length)
    return F.zip_with(starts, ends, lambda start, end: slice_fn(start + 1, end - start))
