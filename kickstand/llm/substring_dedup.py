"""Remove passages that occur in an earlier document, using fixed-size blocks as anchors.

Each document is split into half-window blocks, so any repeated window contains a whole block of
its source. Every rolling window of every document probes the index of those blocks. Each hit is
then extended word by word in both directions, and neighbouring extended hits are merged into
maximal repeats. See Bentley and McIlroy, "Data compression using long common strings", 1999.
"""

from collections import defaultdict
from collections.abc import Iterator

import numpy as np
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from xxhash import xxh3_128_digest

from kickstand.llm.batches import map_rows
from kickstand.llm.block_index import BlockLayout, extract_hash_tags, with_matching_tags
from kickstand.llm.documents import document_key, bind_once, utf8_bytes, split_words
from kickstand.llm.spans import retained_segments, with_removed_spans
from kickstand.operators.reshape import compute_once
from kickstand.sources.scratch import materialize

# Maximum number of distinct contexts per block for which a hit is compared with every context.
SKEW_THRESHOLD = 16

_SIDES = ("before", "after")


def remove_repeated_passages(
    docs: DataFrame, window: int = 50, crowd: int = SKEW_THRESHOLD
) -> DataFrame:
    """Remove every sequence of `window` words that also occurs in a document with a smaller id.

    Words are matched exactly against the original input, so a passage is kept only in the first
    document that contains it. Adds `removed` (merged word spans, as `start` and `end`),
    `n_removed`, `kept_words` and `n_words` (the count before removal). If any words are removed,
    `text` becomes the rest joined by spaces. Other texts, including null and empty, are unchanged.

    Rows with the same id are not deduplicated against each other, and rows with a null id are
    excluded from matching. Around a block with more than `crowd` distinct contexts, whole windows
    are used as anchors to avoid pairwise comparison of common passages. This does not affect the
    result. Anchors are matched by 128-bit hashes.
    """
    if window < 1:
        raise ValueError("window must be at least 1")
    layout = BlockLayout(window)
    texts = docs.filter(F.isnotnull("doc_id")).select(
        document_key().alias("key"),
        F.col("doc_id").cast("long"),
        utf8_bytes().alias("text"),
    )
    candidates = with_matching_tags(texts, layout, crowd)
    hits = map_rows(
        candidates.select("key", "doc_id", "text", "tags", "crowded_tags"),
        lambda rows: _hits(rows, layout),
        "key binary, doc_id long, anchor array<binary>, before array<binary>, after array<binary>,"
        " positions array<array<int>>, blocks int",
        large_rows=True,
    )
    docs_with_spans = with_removed_spans(
        docs, _extend_matches(materialize(hits), layout)
    )

    def drop_removed_words(words: Column) -> Column:
        return F.flatten(
            retained_segments(
                F.size(words), lambda pos, size: F.slice(words, pos, size)
            )
        )

    deduped_text = F.when(F.col("n_removed") > 0, F.array_join("kept_words", " "))
    return docs_with_spans.withColumn(
        "kept_words", bind_once(split_words(), drop_removed_words)
    ).withColumns(
        {
            "n_words": F.size("kept_words") + F.col("n_removed"),
            "text": F.coalesce(deduped_text, "text"),
        }
    )


def _hits(rows: Iterator[tuple], layout: BlockLayout) -> Iterator[tuple]:
    """Yield each text's anchors (blocks, then whole windows) with their left and right contexts.

    Each context starts with the word nearest the anchor, and every word is followed by a space.
    Identical hits are emitted once, with all their positions.
    """
    block_size, window = layout.size, layout.window
    for key, doc_id, text, tags, skewed_tags in rows:
        words = text.split()
        doc_tags = extract_hash_tags(layout.rolling_hashes(words))
        forward_text, reversed_text = (
            b" ".join([*seq, b""]) for seq in (words, words[::-1])
        )
        offsets = np.append(
            0, np.flatnonzero(np.frombuffer(forward_text, np.uint8) == ord(" ")) + 1
        )
        hit_positions = defaultdict(list)
        n_bytes = len(forward_text)

        positions = np.flatnonzero(np.isin(doc_tags, tags))
        starts, ends = layout.surroundings(positions, len(words))
        bounds = offsets[[starts, positions, positions + block_size, ends]].tolist()
        for pos, start, anchor_start, anchor_end, end in zip(
            positions.tolist(), *bounds
        ):
            before = reversed_text[n_bytes - anchor_start : n_bytes - start]
            after = forward_text[anchor_end:end]
            hit_positions[
                xxh3_128_digest(forward_text[anchor_start:anchor_end]), before, after
            ].append(pos)
        block_count = len(hit_positions)

        skewed_cumsum = np.append(0, np.isin(doc_tags, skewed_tags).cumsum())
        positions = np.flatnonzero(
            skewed_cumsum[block_size:] > skewed_cumsum[:-block_size]
        )
        positions = positions[positions + window <= len(words)]
        bounds = offsets[[positions, positions + window]].tolist()
        for pos, anchor_start, anchor_end in zip(positions.tolist(), *bounds):
            hit_positions[
                xxh3_128_digest(forward_text[anchor_start:anchor_end]), b"", b""
            ].append(pos)

        if hit_positions:
            yield key, doc_id, *zip(*hit_positions), list(
                hit_positions.values()
            ), block_count


def _extend_matches(doc_hits: DataFrame, layout: BlockLayout) -> DataFrame:
    """Return `key`, `start` and `end` for hits that extend to a window of an earlier document."""
    exploded = F.posexplode(F.arrays_zip("anchor", "before", "after", "positions"))
    width = F.when(F.col("pos") < F.col("blocks"), layout.size).otherwise(layout.window)
    hits = doc_hits.select("key", "doc_id", "blocks", exploded)
    hits = hits.select("key", "doc_id", "col.*", width.alias("width"))
    is_block_aligned = F.exists(
        "positions", lambda position: position % layout.size == 0
    )
    sources = materialize(
        hits.filter((F.col("width") == layout.window) | is_block_aligned)
        .groupBy("anchor", "before", "after")
        .agg(F.min("doc_id").alias("first_id"))
        .groupBy("anchor")
        .agg(F.collect_list(F.struct("first_id", "before", "after")).alias("sources"))
    )

    def extend_match(source: Column) -> Column:
        lengths = (
            _common_prefix_words(F.col(side), source[side]).alias(side)
            for side in _SIDES
        )
        return F.struct(*lengths)

    def covers_window(extension: Column) -> Column:
        return (
            extension["before"] + F.col("width") + extension["after"] >= layout.window
        )

    earlier_sources = F.filter(
        "sources", lambda source: source["first_id"] < F.col("doc_id")
    )
    # Force a sort-merge join: Spark uses the pre-explode size of the hits and might broadcast them.
    joined = hits.join(sources.hint("merge"), "anchor")
    extended = compute_once(
        joined,
        reach=F.filter(F.transform(earlier_sources, extend_match), covers_window),
    )
    repeats = extended.filter(F.size("reach") > 0).withColumn(
        "at", F.explode("positions")
    )
    return repeats.select(
        "key",
        (F.col("at") - F.array_max("reach.before")).alias("start"),
        (F.col("at") + F.col("width") + F.array_max("reach.after")).alias("end"),
    )


def _common_prefix_words(first: Column, second: Column) -> Column:
    """Count the words in the longest common prefix of two contexts."""
    first = first.cast("string")
    second = second.cast("string")
    word_count = F.octet_length(first) - F.octet_length(F.replace(first, F.lit(" ")))
    matches = F.zip_with(
        F.split(first, " "), F.split(second, " "), lambda a, b: a.eqNullSafe(b)
    )
    mismatch_index = F.array_position(matches, False).cast("int") - 1
    return F.when(first == second, word_count).otherwise(mismatch_index)
