"""Pack documents into training batches using optimal length bucketing."""

from collections.abc import Mapping

import numpy as np
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from kickstand.llm.documents import bind_once, word_count
from kickstand.operators.ordered import assign_range_blocks, with_running_totals
from kickstand.sources.scratch import materialize


def pack_into_batches(
    docs: DataFrame,
    length: Column | None = None,
    max_length: int = 2048,
    buckets: int = 16,
    batch_tokens: int = 65_536,
) -> DataFrame:
    """Assign all document tokens to batches of sequences padded to the same length.

    `length` is a document's token count, such as `n_tokens` from `with_token_counts`, and defaults
    to its word count. Documents are split into sequences of at most `max_length` tokens. Each is
    padded to one of `buckets` lengths, chosen to minimize padding across the corpus. A batch
    holds as many sequences from one bucket as fit into `batch_tokens`, including padding, in a
    deterministic pseudo-random order. Only the last batch of a bucket may be partial.

    Returns one row per sequence: `doc_id`, `start` (zero-based token offset), `n_tokens`,
    `bucket_length`, `padding`, `batch_id` and `slot` (both zero-based). A document of zero or null
    length produces one row with 0 tokens and no bucket or batch. Rows with a null or duplicate id
    are packed normally. Only the length histogram is collected to the driver.
    """
    _validate_sizes(max_length, buckets, batch_tokens)
    length = (
        word_count() if length is None else F.greatest(length, F.lit(0)).cast("long")
    )
    sequences = _materialize_with_row_ids(
        docs.select("doc_id", length.alias("length"))
        .withColumn("start", F.explode(_sequence_offsets(F.col("length"), max_length)))
        .select(
            "doc_id",
            "start",
            F.least(F.col("length") - F.col("start"), F.lit(max_length)).alias(
                "n_tokens"
            ),
        )
    )
    batched_sequences = _assign_batch_slots(
        sequences.filter(F.col("n_tokens") > 0), buckets, batch_tokens
    )
    empty_sequences = sequences.filter(F.col("n_tokens") == 0).withColumn(
        "padding", F.lit(0)
    )
    return batched_sequences.unionByName(
        empty_sequences, allowMissingColumns=True
    ).drop("row")


def fill_batches(
    docs: DataFrame,
    tokens: Column,
    pad_token: int | str,
    max_length: int = 2048,
    buckets: int = 16,
    batch_tokens: int = 65_536,
) -> DataFrame:
    """Build batches from each document's `tokens` array, using the `pack_into_batches` layout.

    Returns one training-ready row per batch: `batch_id`, `bucket_length` and `sequences`. Each
    sequence has `slot`, `doc_id`, `start`, `n_tokens`, and `tokens` padded with `pad_token`. Null
    and empty arrays are skipped. Rows with a null or duplicate id keep their own tokens. The
    layout is computed from lengths alone, and no group holds more than `batch_tokens` tokens.
    """
    _validate_sizes(max_length, buckets, batch_tokens)

    def split_into_sequences(doc_tokens: Column) -> Column:
        def slice_sequence(start: Column) -> Column:
            chunk = F.slice(doc_tokens, start.cast("int") + 1, max_length)
            return F.struct(start.alias("start"), chunk.alias("tokens"))

        return F.transform(
            _sequence_offsets(F.size(doc_tokens).cast("long"), max_length),
            slice_sequence,
        )

    sequences = _materialize_with_row_ids(
        docs.select("doc_id", F.inline(bind_once(tokens, split_into_sequences)))
        .withColumn("n_tokens", F.size("tokens").cast("long"))
        .filter(F.col("n_tokens") > 0)
    )
    padded_tokens = F.concat(
        "tokens", F.array_repeat(F.lit(pad_token), F.col("padding").cast("int"))
    )
    sequence = F.struct(
        "slot", "doc_id", "start", "n_tokens", padded_tokens.alias("tokens")
    )
    # Tokens can be far larger in memory than on disk, so never broadcast them.
    return (
        _assign_batch_slots(sequences.drop("tokens"), buckets, batch_tokens)
        .join(sequences.select("row", "tokens").hint("merge"), "row")
        .groupBy("batch_id", "bucket_length")
        .agg(F.sort_array(F.collect_list(sequence)).alias("sequences"))
    )


def optimal_boundaries(histogram: Mapping[int, int], buckets: int) -> list[int]:
    """Return up to `buckets` bucket lengths that minimize padding for a length histogram.

    Dynamic programming adds one bucket at a time. The optimal start of the last bucket is
    non-decreasing in its end, so each step uses divide and conquer and runs in O(n log n).
    """
    lengths = sorted(histogram)
    if len(lengths) <= buckets:
        return lengths
    cumulative_counts = np.cumsum([0, *(histogram[length] for length in lengths)])
    # cost[n] is the total padded size for the n shortest lengths, using the buckets added so far.
    cost = cumulative_counts * np.array([0, *lengths])
    best_starts = []
    for _ in range(buckets - 1):
        next_cost = np.zeros_like(cost)
        starts = np.zeros_like(cost)
        pending_ranges = [(1, len(lengths), 0, len(lengths) - 1)]
        while pending_ranges:
            first_end, last_end, low, high = pending_ranges.pop()
            if first_end > last_end:
                continue
            end = (first_end + last_end) // 2
            candidates = slice(low, min(high + 1, end))
            candidate_costs = (
                cost[candidates]
                + (cumulative_counts[end] - cumulative_counts[candidates])
                * lengths[end - 1]
            )
            next_cost[end], starts[end] = (
                candidate_costs.min(),
                low + candidate_costs.argmin(),
            )
            pending_ranges.append((first_end, end - 1, low, starts[end]))
            pending_ranges.append((end + 1, last_end, starts[end], high))
        cost = next_cost
        best_starts.append(starts)
    ends = [len(lengths)]
    for starts in reversed(best_starts):
        ends.append(starts[ends[-1]])
    return [lengths[end - 1] for end in reversed(ends)]


def _validate_sizes(max_length: int, buckets: int, batch_tokens: int) -> None:
    if not 1 <= max_length <= batch_tokens or buckets < 1:
        raise ValueError(
            "need 1 <= max_length <= batch_tokens, and at least one bucket"
        )


def _sequence_offsets(length: Column, max_length: int) -> Column:
    """Return the start offsets of a document's sequences. An empty document still gets one."""
    return F.sequence(F.lit(0), F.greatest(length - 1, F.lit(0)), F.lit(max_length))


def _materialize_with_row_ids(sequences: DataFrame) -> DataFrame:
    """Add a unique `row` id and materialize the result to keep the ids stable."""
    return materialize(sequences.withColumn("row", F.monotonically_increasing_id()))


def _assign_batch_slots(
    sequences: DataFrame, buckets: int, batch_tokens: int
) -> DataFrame:
    """Add `bucket_length`, `padding`, `batch_id` and `slot` to non-empty sequences."""
    histogram = dict(sequences.groupBy("n_tokens").count().collect())
    boundaries = optimal_boundaries(histogram, buckets) or [batch_tokens]
    batch_offsets = _bucket_batch_offsets(histogram, boundaries, batch_tokens)

    bucket = F.size(
        F.filter(F.lit(boundaries), lambda boundary: boundary < F.col("n_tokens"))
    )
    # `row` only breaks ties between otherwise identical sequences, so they can span partitions.
    sort_keys = [F.xxhash64("doc_id", "start"), "doc_id", "start", "n_tokens", "row"]
    blocks = assign_range_blocks(
        sequences.withColumn("bucket", bucket), ["bucket", *sort_keys]
    )
    ranked = with_running_totals(blocks, ["bucket"], sort_keys, {"rank": F.lit(1)})

    bucket_length = F.lit(boundaries)[F.col("bucket")]
    batch_size = F.lit([batch_tokens // boundary for boundary in boundaries])[
        F.col("bucket")
    ]
    batch_in_bucket = F.call_function("div", F.col("rank") - 1, batch_size)
    return ranked.select(
        *sequences.columns,
        bucket_length.alias("bucket_length"),
        (bucket_length - F.col("n_tokens")).alias("padding"),
        (F.lit(batch_offsets)[F.col("bucket")] + batch_in_bucket).alias("batch_id"),
        ((F.col("rank") - 1) % batch_size).cast("int").alias("slot"),
    )


def _bucket_batch_offsets(
    histogram: Mapping[int, int], boundaries: list[int], batch_tokens: int
) -> list[int]:
    """Return the id of each bucket's first batch."""
    offsets = [0]
    for low, high in zip([0, *boundaries], boundaries[:-1]):
        num_sequences = sum(
            count for length, count in histogram.items() if low < length <= high
        )
        batch_size = batch_tokens // high
        offsets.append(offsets[-1] + (num_sequences + batch_size - 1) // batch_size)
    return offsets
