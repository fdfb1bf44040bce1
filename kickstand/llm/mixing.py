"""Mix sources to target weights using only DataFrame functions, without sorting documents.

Each document gets a sampling hash of its id and text (the `lot` column). A source is repeated for
full epochs, and the remainder of its target is filled with documents whose hash is below a
threshold. Histograms over the leading hash bits locate that threshold. A single task only needs
to hold one source's histogram or, when computing targets, one row per source.
"""

from collections.abc import Mapping

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from kickstand.llm.documents import (
    join_document_results,
    unique_column_name,
    word_count,
)
from kickstand.operators.joins import join_null_safe
from kickstand.operators.ordered import BLOCK, with_running_totals
from kickstand.sources.scratch import materialize

_SAMPLING_HASH_BITS = 60
_CUTOFF_COLUMNS = ["threshold", "tied"]


def weights_by_name(
    weights: Mapping[str | None, float], default: float = 0.0
) -> Column:
    """Map each source to its weight, using `default` for unlisted sources."""
    weight = F.lit(default)
    for source, value in weights.items():
        weight = F.when(F.col("source").eqNullSafe(source), value).otherwise(weight)
    return weight


def round_robin_weights(*weights: float) -> Column:
    """Assign weights round-robin to sources in code point order, with nulls last."""
    source_index = F.row_number().over(Window.orderBy(F.asc_nulls_last("source"))) - 1
    return F.array(*map(F.lit, weights))[source_index % len(weights)]


def plan_mix(
    docs: DataFrame,
    weight: Column,
    share: float = 1.0,
    max_copies: int = 3,
    size: Column | None = None,
    seed: int = 0,
    bucket_bits: int = 12,
) -> DataFrame:
    """Compute how many `copies` of each document to include in the mix.

    The mix totals `share` times the sum of `size`, which defaults to the word count. It is split
    across sources by `weight`, an expression over `source` and `source_size`. Each target is capped
    at `max_copies` times the source's size, and the excess is redistributed by weight. A source's
    sampled size is within half a document of its target. Samples are nested: a larger target
    includes everything selected for a smaller one. Each histogram has `2**bucket_bits` buckets
    per source, which does not affect the result.

    Adds `size`, `source_size`, `target`, `threshold` and `copies`. Null is a separate source, and a
    null size counts as 0. Sources with no size or weight get no copies. Rows with the same id and
    text share a sampling hash. If it equals the threshold, as many of them are selected as fit.
    """
    size = word_count() if size is None else F.coalesce(size, F.lit(0)).cast("long")
    sampling_hash = F.shiftrightunsigned(
        F.xxhash64(F.lit(seed), "doc_id", "text"), 64 - _SAMPLING_HASH_BITS
    )
    doc_hashes = materialize(
        docs.select("source", sampling_hash.alias("lot"), size.alias("size"))
    )
    targets = materialize(
        _compute_source_targets(doc_hashes, weight, share, max_copies)
    )

    full_epochs = F.coalesce(F.floor(F.try_divide("target", "source_size")), F.lit(0))
    remainder = F.greatest(
        F.col("target") - full_epochs * F.col("source_size"), F.lit(0)
    )
    thresholds = _compute_sampling_thresholds(
        doc_hashes, targets.select("source", remainder.alias("budget")), bucket_bits
    )
    plan = materialize(
        join_null_safe(targets, thresholds, ["source"], "left").fillna(
            0, _CUTOFF_COLUMNS
        )
    )

    tie_quota_column = unique_column_name(docs, "tied")
    source_plan = plan.withColumnsRenamed({"source": "key", "tied": tie_quota_column})
    copies = F.least(
        full_epochs + (sampling_hash < F.col("threshold")).cast("int"),
        F.lit(max_copies),
    )
    planned_docs = join_document_results(
        docs.withColumn("size", size), F.col("source"), source_plan
    )
    planned_docs = planned_docs.withColumn("copies", copies.cast("int"))
    if not plan.filter(F.col("tied") > 0).isEmpty():
        is_tied = (sampling_hash == F.col("threshold")) & (F.col(tie_quota_column) > 0)
        planned_docs = planned_docs.filter(~is_tied).union(
            _allocate_extra_copies(planned_docs.filter(is_tied), tie_quota_column)
        )
    return planned_docs.drop(tie_quota_column)


def apply_mix_plan(planned_docs: DataFrame) -> DataFrame:
    """Explode each document into one row per planned copy, with a zero-based `copy` index."""
    copy_indices = F.sequence(F.lit(0), F.col("copies") - 1)
    return planned_docs.filter(F.col("copies") > 0).withColumn(
        "copy", F.explode(copy_indices)
    )


def _compute_source_targets(
    doc_hashes: DataFrame, weight: Column, share: float, max_copies: int
) -> DataFrame:
    """Compute each source's size and target by water-filling over one row per source.

    Sources saturate in order of capacity per unit weight. Assuming all preceding sources are
    saturated gives an allocation rate per unit weight for the rest. The highest such rate is the
    one that iterative redistribution would converge to.
    """
    capacity = F.col("source_size") * float(max_copies)
    saturation_window = Window.orderBy(
        F.try_divide(capacity, "weight").asc_nulls_last(), "source"
    )
    preceding_window = saturation_window.rowsBetween(Window.unboundedPreceding, -1)
    full_window = saturation_window.rowsBetween(
        Window.unboundedPreceding, Window.unboundedFollowing
    )

    def sum_preceding(column: Column | str) -> Column:
        return F.coalesce(F.sum(column).over(preceding_window), F.lit(0))

    rate = F.try_divide(
        F.sum("source_size").over(full_window) * share - sum_preceding(capacity),
        F.sum("weight").over(full_window) - sum_preceding("weight"),
    )
    fair_share = F.coalesce(F.max("rate").over(full_window), F.lit(0)) * F.col("weight")
    return (
        doc_hashes.groupBy("source")
        .agg(F.sum("size").alias("source_size"))
        .withColumn("weight", F.greatest(weight.cast("double"), F.lit(0)))
        .withColumn("rate", rate)
        .select("source", "source_size", F.least(capacity, fair_share).alias("target"))
    )


def _compute_sampling_thresholds(
    doc_hashes: DataFrame, budgets: DataFrame, bucket_bits: int
) -> DataFrame:
    """Find the cutoff where each source's cumulative size, in hash order, is closest to its budget.

    The cutoff includes all rows with a hash below `threshold`, plus `tied` rows with an equal hash.
    """
    preceding_size = F.sum("size").over(
        Window.partitionBy("source").orderBy("bucket")
    ) - F.col("size")
    for shift in [*range(_SAMPLING_HASH_BITS - bucket_bits, 0, -bucket_bits), 0]:
        histogram = doc_hashes.groupBy(
            "source", F.shiftright("lot", shift).alias("bucket")
        ).agg(
            F.sum("size").alias("size"),
            F.count("*").alias("rows"),
            F.min("lot").alias("low"),
            F.max("lot").alias("high"),
        )
        cutoff_buckets = materialize(
            join_null_safe(histogram, budgets, ["source"])
            .withColumn("budget", F.col("budget") - preceding_size)
            .filter((F.col("budget") >= 0) & (F.col("budget") < F.col("size")))
        )
        if cutoff_buckets.filter(F.col("low") < F.col("high")).isEmpty():
            break
        budgets = cutoff_buckets.select("source", "budget")
        doc_hashes = materialize(
            join_null_safe(
                doc_hashes, cutoff_buckets.select("source", "low", "high"), ["source"]
            )
            .filter(F.col("lot").between(F.col("low"), F.col("high")))
            .select(*doc_hashes.columns)
        )
    selected_count = F.round(F.col("budget") / F.col("size") * F.col("rows")).cast(
        "long"
    )
    threshold = F.col("low") + (selected_count == F.col("rows")).cast("long")
    return cutoff_buckets.select(
        "source", threshold, selected_count % F.col("rows")
    ).toDF("source", *_CUTOFF_COLUMNS)


def _allocate_extra_copies(tied_docs: DataFrame, quota_column: str) -> DataFrame:
    """Number each source's tied rows by block and add one copy to those within `quota_column`."""
    blocks = materialize(
        tied_docs.select(
            F.struct("*").alias("doc"),
            F.struct("source").alias("tie"),
            F.spark_partition_id().alias(BLOCK),
        )
    )
    numbered = with_running_totals(blocks, ["tie"], [BLOCK], {"number": F.lit(1)})
    copies = F.col("doc.copies") + (F.col("number") <= F.col("doc")[quota_column]).cast(
        "int"
    )
    return numbered.select(
        F.col("doc").withField("copies", copies).alias("doc")
    ).select("doc.*")
