"""Remove repeated byte strings using a sparse suffix array built by a distributed merge sort.

Sorting the suffix at every byte would shuffle hundreds of times the corpus size. Instead, each
window gets a content-defined anchor in its first half, so equal windows get the same anchor and
only the suffixes at anchors need sorting, each with its left context (the preceding bytes):

1. The first half window of each such suffix, its seed, is counted by hash. A suffix with a unique
   seed cannot be part of a repeat and is excluded from the sort.
2. Tasks sort the remaining suffixes into runs, one per seed bucket, and shuffle them front-coded.
3. Each bucket's runs are merged by a loser tree, which also yields longest common prefix (LCP)
   lengths. Suffixes whose common prefix and common left context cover a window mark a repeat.

Hashes are used only to filter and partition suffixes. Every removal is verified by byte comparison.
See Lee et al., "Deduplicating training data makes language models better", 2022, and
Grabowski and Raniszewski, "Sampling the suffix array with minimizers", 2015.
"""

import struct
from collections import Counter, defaultdict
from collections.abc import Iterable, Iterator
from dataclasses import dataclass
from itertools import groupby, pairwise
from operator import itemgetter

import numpy as np
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from xxhash import xxh3_64_intdigest

from kickstand.llm.batches import common_prefix, batch_by_size, map_rows
from kickstand.llm.documents import (
    document_key,
    bind_once,
    shuffle_partitions,
    with_join_hint,
    utf8_bytes,
)
from kickstand.llm.spans import retained_segments, with_removed_spans
from kickstand.llm.suffix_runs import Entry, decode_run, encode_run, merge_runs
from kickstand.sources.scratch import materialize

Span = tuple[bytes, int, int]

# Maximum number of distinct contexts per seed that are sent to a single task.
SKEW_THRESHOLD = 1024

_SUFFIXES_PER_SORT = 60_000
_SUFFIXES_PER_BUCKET = 60_000
_RUNS_PER_MERGE = 16_384

# A suffix's payload is its document key and position, followed by its left context.
_ORIGIN_FORMAT = "<16sI"
_ORIGIN_SIZE = struct.calcsize(_ORIGIN_FORMAT)

_POSITION_BITS = 24
_WINDOW_BATCH_SIZE = 2**18
_GOLDEN_RATIO = 0x9E3779B97F4A7C15


def remove_repeated_bytes(
    docs: DataFrame, window: int = 400, crowd: int = SKEW_THRESHOLD
) -> DataFrame:
    """Remove every substring of `window` bytes that occurs more than once in the corpus.

    All occurrences are removed, even if they overlap or are in the same document. Matching uses
    the original input and never crosses document boundaries. Adds `n_bytes`, `removed` (merged
    byte spans, as `start` and `end`), `n_removed` and `kept_bytes`. `text` becomes the remaining
    bytes, with U+FFFD replacing any partially removed character.

    Null, empty and short texts are unchanged. Ids are ignored, so duplicate rows count as repeats.
    Around a seed with more than `crowd` distinct contexts, such as at the edge of a very common
    passage, every window is sorted as a separate suffix. This spreads skewed seeds across all
    buckets and does not affect the result.
    """
    if not 16 <= window <= 2**20:
        raise ValueError("window must be between 16 and 2**20 bytes")
    texts = docs.select(document_key().alias("key"), utf8_bytes().alias("text"))
    docs_with_spans = with_removed_spans(
        docs, _find_repeated_spans(texts, _AnchorSelector(window), crowd)
    )

    def drop_removed_bytes(text: Column) -> Column:
        segments = retained_segments(
            F.length(text), lambda pos, size: F.substr(text, pos, size)
        )
        return F.array_join(segments.cast("array<string>"), "").cast("binary")

    byte_columns = {
        "n_bytes": F.length(utf8_bytes()).cast("long"),
        "kept_bytes": bind_once(utf8_bytes(), drop_removed_bytes),
    }
    deduped_text = F.make_valid_utf8(F.col("kept_bytes").cast("string"))
    return docs_with_spans.withColumns(byte_columns).withColumn(
        "text", F.when(F.isnotnull("text"), deduped_text)
    )


@dataclass(frozen=True)
class _AnchorSelector:
    """Selects a window's anchor: the leftmost 8-byte minimizer starting in its first half."""

    window: int

    @property
    def reach(self) -> int:
        return self.window // 2

    @property
    def seed_size(self) -> int:
        return self.window - self.reach + 1

    def stretches(self, text: bytes) -> Iterator[tuple[int, int, int, int]]:
        """Yield (start, anchor, end, seed hash) for each run of windows that share an anchor."""
        n_windows = len(text) - self.window + 1
        seed_size = self.seed_size
        for offset in range(0, n_windows, _WINDOW_BATCH_SIZE):
            anchors = self._choose(
                text, offset, min(_WINDOW_BATCH_SIZE, n_windows - offset)
            )
            bounds = [
                0,
                *(np.flatnonzero(anchors[1:] != anchors[:-1]) + 1).tolist(),
                len(anchors),
            ]
            for (start, stop), anchor in zip(
                pairwise(bounds), anchors[bounds[:-1]].tolist()
            ):
                seed = _hash(text[anchor : anchor + seed_size])
                yield offset + start, anchor, offset + stop - 1 + self.window, seed

    def _choose(self, text: bytes, offset: int, n_windows: int) -> np.ndarray:
        n_positions = n_windows + self.reach - 1
        ngrams = np.ndarray(n_positions, "<u8", text, offset, strides=(1,))
        hashes = ngrams * np.uint64(_GOLDEN_RATIO) >> _POSITION_BITS << _POSITION_BITS
        minima = hashes | np.arange(n_positions, dtype=np.uint64)
        width = 1
        while width < self.reach:
            step = min(width, self.reach - width)
            minima = np.minimum(minima[:-step], minima[step:])
            width = width + step
        return (minima & (2**_POSITION_BITS - 1)) + offset


def _hash(data: bytes) -> int:
    return xxh3_64_intdigest(data) >> 1


def _find_repeated_spans(
    texts: DataFrame, selector: _AnchorSelector, crowd: int
) -> DataFrame:
    candidate_seeds, n_suffixes = _find_repeated_seeds(texts, selector, crowd)
    buckets = max(2 * shuffle_partitions(texts), n_suffixes // _SUFFIXES_PER_BUCKET)
    # Sort so a retried task produces identical runs; some of its output may already be merged.
    candidates = texts.join(
        with_join_hint(candidate_seeds), "key"
    ).sortWithinPartitions("key")
    runs = map_rows(
        candidates.select("key", "text", "seeds", "crowded_seeds"),
        lambda rows: _build_sorted_runs(_generate_suffixes(rows, selector), buckets),
        "bucket long, depth int, run binary, settled array<struct<key binary, start int, end int>>",
        large_rows=True,
    )
    return map_rows(
        runs.repartition("bucket").sortWithinPartitions("bucket", "depth"),
        lambda rows: _merge_buckets(rows, selector.window),
        "key binary, start int, end int",
    )


def _find_repeated_seeds(
    texts: DataFrame, selector: _AnchorSelector, crowd: int
) -> tuple[DataFrame, int]:
    """Return each document's seeds that repeat in the corpus, and an estimated suffix count."""

    def extract_seeds(rows: Iterator[tuple]) -> Iterator[tuple]:
        for key, text in rows:
            anchor_spans = selector.stretches(text)
            counts = Counter(
                (seed, _hash(text[start:end])) for start, _, end, seed in anchor_spans
            )
            if counts:
                yield key, *zip(*counts), list(counts.values())

    schema = "key binary, seed array<long>, surroundings array<long>, copies array<int>"
    doc_seeds = materialize(map_rows(texts, extract_seeds, schema))
    seeds = doc_seeds.select(
        "key", F.inline(F.arrays_zip("seed", "surroundings", "copies"))
    )
    repeated_seeds = materialize(
        seeds.groupBy("seed")
        .agg(
            F.sum("copies").alias("total"),
            (F.count_distinct("surroundings") > crowd).alias("crowded"),
        )
        .filter(F.col("total") > 1)
    )
    is_skewed = F.col("crowded")
    candidate_seeds = materialize(
        seeds.join(repeated_seeds, "seed")
        .groupBy("key")
        .agg(
            F.collect_set(F.when(~is_skewed, F.col("seed"))).alias("seeds"),
            F.collect_set(F.when(is_skewed, F.col("seed"))).alias("crowded_seeds"),
        )
    )
    n_suffixes = F.sum(F.col("total") * F.when(is_skewed, selector.reach).otherwise(1))
    return candidate_seeds, repeated_seeds.agg(n_suffixes).first()[0] or 0


def _generate_suffixes(
    rows: Iterator[tuple], selector: _AnchorSelector
) -> Iterator[tuple]:
    """Yield each suffix to sort as (depth, suffix, reversed left context), along with its span.

    The depth is the minimum common prefix length required to match another suffix.
    """
    window = selector.window
    seed_size = selector.seed_size
    for key, text, seeds, skewed_seeds in rows:
        seeds = set(seeds)
        skewed_seeds = set(skewed_seeds)
        for start, anchor, end, seed in selector.stretches(text):
            if seed in seeds:
                yield (seed_size, text[anchor:end], text[start:anchor][::-1]), (
                    key,
                    start,
                    end,
                )
            elif seed in skewed_seeds:
                for pos in range(start, end - window + 1):
                    yield (window, text[pos : pos + window], b""), (
                        key,
                        pos,
                        pos + window,
                    )


def _build_sorted_runs(suffixes: Iterator[tuple], buckets: int) -> Iterator[tuple]:
    """Sort bounded batches of suffixes into runs, bucketed by prefix hash.

    Each batch is deduplicated before the shuffle, so a bucket receives a repeated passage only once
    per run. The duplicates' spans are already confirmed repeats and can be sent to any bucket.
    """
    for batch in batch_by_size(suffixes, lambda _: 1, _SUFFIXES_PER_SORT):
        occurrences = defaultdict(list)
        runs = defaultdict(list)
        duplicate_spans = []
        for content, span in batch:
            occurrences[content].append(span)
        for (depth, suffix, left_context), spans in occurrences.items():
            key, start, _ = spans[0]
            payload = (
                struct.pack(_ORIGIN_FORMAT, key, start + len(left_context))
                + left_context
            )
            runs[_hash(suffix[:depth]) % buckets, depth].append((suffix, payload))
            if len(spans) > 1:
                duplicate_spans += spans
        for (bucket, depth), run in runs.items():
            yield bucket, depth, encode_run(run), []
        for key, spans in groupby(
            _merge_overlapping_spans(duplicate_spans), itemgetter(0)
        ):
            yield _hash(key) % buckets, 0, b"", list(spans)


def _merge_buckets(rows: Iterator[tuple], window: int) -> Iterator[Span]:
    """Merge each bucket's runs in bounded batches and yield the repeated spans.

    A very common passage appears in every run. Entries are deduplicated after each partial merge,
    so task memory depends on the bucket's distinct suffixes rather than their total occurrences.
    """
    for (_, depth), bucket_rows in groupby(rows, itemgetter(0, 1)):
        runs = []
        for _, _, run, confirmed_spans in bucket_rows:
            yield from (tuple(span.values()) for span in confirmed_spans)
            if run:
                runs.append(decode_run(run))
            if len(runs) == _RUNS_PER_MERGE:
                distinct, duplicate_spans = _deduplicate_entries(merge_runs(runs))
                runs = [iter(distinct)]
                yield from duplicate_spans
        for group in _group_by_prefix(merge_runs(runs), depth):
            yield from _find_group_repeats(group, window)


def _deduplicate_entries(entries: Iterator[Entry]) -> tuple[list[Entry], list[Span]]:
    """Return one entry per (suffix, left context), and the spans of all duplicated entries."""
    distinct, duplicate_spans = [], []
    for suffix, suffix_entries in groupby(entries, itemgetter(1)):
        occurrences = defaultdict(list)
        for entry in suffix_entries:
            occurrences[entry[2][_ORIGIN_SIZE:]].append(entry)
        for left_context, group in occurrences.items():
            distinct.append(group[0])
            if len(group) > 1:
                duplicate_spans += (
                    _span_around_anchor(entry, len(left_context), len(suffix))
                    for entry in group
                )
    return distinct, duplicate_spans


def _group_by_prefix(entries: Iterator[Entry], depth: int) -> Iterator[list[Entry]]:
    """Yield groups of two or more adjacent suffixes that share a prefix of `depth` bytes."""
    group = []
    for entry in entries:
        if entry[0] < depth:
            if len(group) > 1:
                yield group
            group = []
        group.append(entry)
    if len(group) > 1:
        yield group


def _find_group_repeats(group: list[Entry], window: int) -> Iterator[Span]:
    """Yield the spans around a group's anchors that belong to repeats of at least `window` bytes.

    Traverses the LCP intervals top-down. Within an interval, the longest match for a suffix's left
    context is adjacent to it when the contexts are sorted, which avoids comparing every pair of
    suffixes.
    """
    lcps = [entry[0] for entry in group]
    left_contexts = [entry[2][_ORIGIN_SIZE:] for entry in group]
    left_lengths = [0] * len(group)
    right_lengths = [0] * len(group)
    intervals = [(0, len(group))]
    while intervals:
        low, high = intervals.pop()
        lcp = min(lcps[low + 1 : high])
        for pair in pairwise(sorted(range(low, high), key=left_contexts.__getitem__)):
            context_lcp = common_prefix(left_contexts[pair[0]], left_contexts[pair[1]])
            if context_lcp + lcp >= window:
                for idx in pair:
                    left_lengths[idx], right_lengths[idx] = (
                        max(left_lengths[idx], context_lcp),
                        lcp,
                    )
        bounds = [low, *(pos for pos in range(low + 1, high) if lcps[pos] == lcp), high]
        intervals += [
            (start, stop) for start, stop in pairwise(bounds) if stop - start > 1
        ]
    for entry, left, right in zip(group, left_lengths, right_lengths):
        if right:
            yield _span_around_anchor(entry, left, right)


def _span_around_anchor(entry: Entry, left: int, right: int) -> Span:
    key, anchor = struct.unpack_from(_ORIGIN_FORMAT, entry[2])
    return key, anchor - left, anchor + right


def _merge_overlapping_spans(spans: Iterable[Span]) -> list[Span]:
    """Sort spans and merge those that overlap or are adjacent within a document."""
    merged = []
    for key, start, end in sorted(spans):
        if merged and merged[-1][0] == key and start <= merged[-1][2]:
            merged[-1] = (key, merged[-1][1], max(merged[-1][2], end))
        else:
            merged.append((key, start, end))
    return merged
