"""A sharded index of the corpus's fixed-size word blocks, probed with every rolling window.

The index grows with the corpus, so probes are shuffled to its shards instead of broadcasting it.
To limit shuffle size, each probe is packed into 8 bytes: a 32-bit hash tag and a 32-bit address
(the document's key hash). Collisions in either only add false positives that are rejected later.
"""

from collections.abc import Iterator
from dataclasses import dataclass
from itertools import groupby
from operator import itemgetter

import numpy as np
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from xxhash import xxh3_64_intdigest

from kickstand.llm.batches import batch_by_size, map_rows
from kickstand.llm.documents import shuffle_partitions, with_join_hint
from kickstand.sources.scratch import materialize

_TEXT_BYTES_PER_BATCH = 4 * 2**20
_TEXT_BYTES_PER_SHARD = 512 * 2**20
_HASH_BASE = 0x9E3779B97F4A7C15

# Payload kinds, in the order a shard reads them. The values sent with the tags are context hashes
# for blocks, unused placeholders for hot ("crowded") tags, and document addresses for probes.
_BLOCKS, _CROWDED, _PROBES = range(3)


@dataclass(frozen=True)
class BlockLayout:
    """Block sizing that guarantees any `window` consecutive words contain a full aligned block."""

    window: int

    @property
    def size(self) -> int:
        """The number of words in a block."""
        return (self.window + 1) // 2

    def surroundings(
        self, positions: np.ndarray, num_words: int
    ) -> tuple[np.ndarray, np.ndarray]:
        """Return the start and end offsets of each block's context.

        The context spans all windows in which that block is the first full block.
        """
        return np.maximum(positions - self.size + 1, 0), np.minimum(
            positions + self.window, num_words
        )

    def rolling_hashes(self, words: list[bytes]) -> np.ndarray:
        """Return the polynomial hash of each block-sized n-gram; empty if under `window` words."""
        if len(words) < self.window:
            return np.zeros(0, np.uint64)
        word_hashes = np.fromiter(map(xxh3_64_intdigest, words), np.uint64, len(words))
        return np.convolve(
            word_hashes, np.full(self.size, _HASH_BASE, np.uint64).cumprod(), "valid"
        )


def extract_hash_tags(hashes: np.ndarray) -> np.ndarray:
    """Return the low 32 bits of each hash as its index tag. The high 32 bits select the shard."""
    return hashes.astype(np.int32)


def with_matching_tags(
    texts_df: DataFrame, layout: BlockLayout, crowd: int
) -> DataFrame:
    """Return the (`key`, `text`) rows where one row's rolling window matches another row's block.

    Both sides of a match are returned. `tags` lists the matched blocks with at most `crowd`
    distinct contexts, and `crowded_tags` lists the remaining, hot blocks.
    """
    total_bytes = texts_df.agg(F.sum(F.length("text"))).first()[0] or 0
    num_shards = max(
        2 * shuffle_partitions(texts_df), total_bytes // _TEXT_BYTES_PER_SHARD
    )
    addressed_df = texts_df.withColumn("address", F.hash("key"))
    # Sort so a retried task emits identical batches, as some shards may have read the first attempt.
    sorted_df = addressed_df.sortWithinPartitions("key").select("address", "text")
    payloads_df = map_rows(
        sorted_df,
        lambda rows: _build_shard_payloads(rows, layout, num_shards, crowd),
        "shard int, kind int, tags binary, values binary",
        large_rows=True,
    )
    probe_results_df = map_rows(
        payloads_df.repartition("shard").sortWithinPartitions("shard", "kind"),
        lambda rows: _probe_shards(rows, crowd),
        "address array<int>, tag array<int>, crowded array<boolean>",
        large_rows=True,
    )

    def collect_tags(condition: Column) -> Column:
        return F.collect_set(F.when(condition, F.col("tag")))

    hits_df = (
        probe_results_df.select(F.inline(F.arrays_zip("address", "tag", "crowded")))
        .groupBy("address")
        .agg(
            collect_tags(~F.col("crowded")).alias("tags"),
            collect_tags(F.col("crowded")).alias("crowded_tags"),
        )
    )
    return addressed_df.join(with_join_hint(materialize(hits_df)), "address").drop(
        "address"
    )


def _build_shard_payloads(
    rows: Iterator[tuple], layout: BlockLayout, num_shards: int, crowd: int
) -> Iterator[tuple]:
    """Pack the blocks and probes of each batch of texts by shard.

    A hash shared by many texts in a batch would skew its shard, so its probes are redistributed
    with a per-batch salt. Its tag is marked hot on both the original and the salted shard.
    """
    for batch in batch_by_size(
        rows, lambda row: len(row[1]) + 100, _TEXT_BYTES_PER_BATCH
    ):
        addresses, texts = zip(*batch)
        block_hashes, context_hashes, probes = zip(
            *(_compute_index_hashes(text, layout) for text in texts)
        )
        yield from _pack_by_shard(
            _BLOCKS,
            np.concatenate(block_hashes),
            np.concatenate(context_hashes),
            num_shards,
        )

        hashes = np.concatenate(probes)
        order = np.argsort(hashes)
        hashes = hashes[order]
        probe_addresses = np.repeat(addresses, [*map(len, probes)])[order]
        counts = np.diff(np.flatnonzero(np.append(_run_start_mask(hashes), True)))
        is_hot = np.repeat(counts > 2 * crowd, counts)
        salt = np.uint64(addresses[0] % 2**32 << 32)
        hot_hashes = _distinct(np.append(hashes[is_hot], hashes[is_hot] ^ salt))
        yield from _pack_by_shard(
            _CROWDED, hot_hashes, np.zeros_like(hot_hashes), num_shards
        )
        yield from _pack_by_shard(
            _PROBES,
            np.where(is_hot, hashes ^ salt, hashes),
            probe_addresses,
            num_shards,
        )


def _compute_index_hashes(
    text: bytes, layout: BlockLayout
) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Return a text's block hashes, context hashes and distinct rolling hashes."""
    words = text.split()
    hashes = layout.rolling_hashes(words)
    positions = np.arange(0, len(hashes), layout.size)
    starts, ends = layout.surroundings(positions, len(words))
    prefix_sums = np.append(np.uint64(0), (hashes >> 32).cumsum())
    return (
        hashes[positions],
        prefix_sums[ends - layout.size + 1] - prefix_sums[starts],
        _distinct(hashes),
    )


def _pack_by_shard(
    kind: int, hashes: np.ndarray, values: np.ndarray, num_shards: int
) -> Iterator[tuple]:
    shard_ids = (hashes >> 32) * np.uint64(num_shards) >> 32
    order = np.argsort(shard_ids, kind="stable")
    shard_ids = shard_ids[order]
    tags = extract_hash_tags(hashes[order])
    values = values[order].astype(np.int32)
    starts = np.flatnonzero(_run_start_mask(shard_ids)).tolist()
    for start, end in zip(starts, [*starts[1:], len(shard_ids)]):
        yield int(shard_ids[start]), kind, tags[start:end].tobytes(), values[
            start:end
        ].tobytes()


def _probe_shards(rows: Iterator[tuple], crowd: int) -> Iterator[tuple]:
    """Build each shard from its block and hot-tag payloads, then stream its probes against it."""
    for _, payloads in groupby(rows, itemgetter(0)):
        buffers = {kind: (bytearray(), bytearray()) for kind in (_BLOCKS, _CROWDED)}
        shard = None
        for _, kind, tags, values in payloads:
            if kind == _PROBES:
                shard = shard or _Shard(
                    *map(_unpack, [*buffers[_BLOCKS], buffers[_CROWDED][0]]), crowd
                )
                yield shard.probe(_unpack(tags), _unpack(values))
            else:
                buffers[kind][0].extend(tags)
                buffers[kind][1].extend(values)
        if shard:
            yield shard.first_visitors()


class _Shard:
    """Sorted tag index for one shard.

    Every block is also probed by its own document, so a single probe is a self-match, not a hit.
    """

    def __init__(
        self,
        tags: np.ndarray,
        context_hashes: np.ndarray,
        hot_tags: np.ndarray,
        crowd: int,
    ) -> None:
        variant_tags = (
            _distinct(tags.astype(np.int64) << 32 | context_hashes.view(np.uint32))
            >> 32
        )
        # Append a sentinel that matches no tag and keeps `searchsorted` results in bounds.
        self.tags = _distinct(np.concatenate([variant_tags, hot_tags, [2**31]]))
        context_counts = np.bincount(
            np.searchsorted(self.tags, variant_tags), minlength=len(self.tags)
        )
        self.crowded = context_counts > crowd
        self.crowded[np.searchsorted(self.tags, hot_tags)] = True
        self.visits = self.crowded.astype(np.int64)
        self.waiting = np.zeros(len(self.tags), bool)
        self.first = np.zeros(len(self.tags), np.int32)

    def probe(self, tags: np.ndarray, addresses: np.ndarray) -> tuple:
        """Return the hits for a batch of probes, deferring non-hot tags probed only once so far."""
        indices = np.searchsorted(self.tags, tags)
        found = self.tags[indices] == tags
        indices = indices[found]
        addresses = addresses[found]
        np.add.at(self.visits, indices, 1)
        deferred = self.visits[indices] == 1
        self.waiting[indices[deferred]], self.first[indices[deferred]] = (
            True,
            addresses[deferred],
        )
        return self._hits(addresses[~deferred], indices[~deferred])

    def first_visitors(self) -> tuple:
        """Return the hits for deferred first probes whose tag was later probed again."""
        indices = np.flatnonzero(self.waiting & (self.visits > 1))
        return self._hits(self.first[indices], indices)

    def _hits(self, addresses: np.ndarray, indices: np.ndarray) -> tuple:
        return addresses, self.tags[indices].astype(np.int32), self.crowded[indices]


def _unpack(packed: bytes) -> np.ndarray:
    return np.frombuffer(packed, np.int32)


def _run_start_mask(sorted_values: np.ndarray) -> np.ndarray:
    is_run_start = np.ones(len(sorted_values), bool)
    is_run_start[1:] = sorted_values[1:] != sorted_values[:-1]
    return is_run_start


def _distinct(values: np.ndarray) -> np.ndarray:
    sorted_values = np.sort(values)
    return sorted_values[_run_start_mask(sorted_values)]
