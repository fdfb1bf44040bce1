"""Near-duplicate detection using SimHash and deletion-variant signatures.

If fingerprints within Hamming distance d are split into d // 2 + 1 segments, some segment differs
in at most one bit. They then match on a variant of that segment in which one bit is a wildcard.
Fewer, longer segments produce far fewer false candidates than the usual d + 1 exact-match segments.
See Zhang et al., "HmSearch: an efficient Hamming distance query processing algorithm", 2013.
"""

from collections.abc import Iterable
from itertools import combinations, islice, repeat

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from xxhash import xxh64_intdigest

from kickstand.llm.documents import document_key, unique_column_name, utf8_bytes
from kickstand.operators.graph import connected_components
from kickstand.sources.scratch import materialize

_BITS = 64
_SHINGLE_SEED = 42
_SHINGLE_BATCH_SIZE = 2**16 - 1

# Maximum number of distinct fingerprints per segment value that are compared pairwise.
SKEW_THRESHOLD = 64


def simhash(text: Column | str, shingle_words: int = 3) -> Column:
    """Compute a 64-bit fingerprint from the bits set in over half of a text's shingle hashes.

    A shingle is `shingle_words` consecutive words, ASCII-lowercased and joined by spaces. Repeated
    shingles count each time. A shorter text forms one shingle; a null or wordless text hashes to 0.
    """

    @F.arrow_udf("long")
    def fingerprint(texts: pa.Array) -> pa.Array:
        values = [_compute_fingerprint(text.as_py(), shingle_words) for text in texts]
        return pa.array(values, pa.int64())

    return fingerprint(utf8_bytes(text))


def near_duplicate_groups(
    docs: DataFrame, shingle_words: int = 3, max_distance: int = 2
) -> DataFrame:
    """Return the `doc_id`, `fingerprint` and `component_id` of each row.

    Documents are connected if their fingerprints differ in at most `max_distance` bits, so all
    documents without words are connected. `component_id` is the smallest id in the connected
    component. Rows with null ids connect normally; `component_id` is null only if all its ids are.
    """
    fingerprints = _materialize_fingerprints(docs, shingle_words)
    representatives = _find_representatives(fingerprints, max_distance)
    component_id = F.col("leader.doc_id").alias("component_id")
    return fingerprints.join(representatives, "fingerprint").select(
        "doc_id", "fingerprint", component_id
    )


def drop_near_duplicates(
    docs: DataFrame, shingle_words: int = 3, max_distance: int = 2
) -> DataFrame:
    """Keep only the row with the smallest id in each of the `near_duplicate_groups`.

    Null ids sort last. Ties on id are broken by a hash of the text, and any remaining ties are
    broken arbitrarily.
    """
    join_key = unique_column_name(docs, "key")
    representatives = _find_representatives(
        _materialize_fingerprints(docs, shingle_words), max_distance
    )
    # Both sides are shuffled by this key anyway, and the texts must never be broadcast.
    retained_keys = (
        representatives.select(F.col("leader.key").alias(join_key))
        .distinct()
        .hint("merge")
    )
    return (
        docs.withColumn(join_key, document_key())
        .dropDuplicates([join_key])
        .join(retained_keys, join_key)
        .drop(join_key)
    )


def find_hamming_pairs(
    fingerprints: DataFrame, max_distance: int = 2, crowd: int = SKEW_THRESHOLD
) -> DataFrame:
    """Find all pairs `src` < `dst` of distinct `fingerprint` values within `max_distance` bits.

    A segment value shared by more than `crowd` fingerprints is a hot key: joining on its variants
    would be quadratic. Those fingerprints, and any one bit away in that segment, are instead joined
    on variants of the whole fingerprint, which only true matches share. Neither path loses a pair.
    """
    if not 0 <= max_distance <= 4:
        raise ValueError("max_distance must be between 0 and 4")
    segment_masks = [
        F.struct(
            _mask(bits).alias("segment"),
            _mask_combinations(bits, [1]).alias("wildcards"),
        )
        for bits in map(
            np.ndarray.tolist, np.array_split(np.arange(_BITS), max_distance // 2 + 1)
        )
    ]
    segments = F.array(*segment_masks)
    wildcards = F.map_from_entries(segments)[F.col("segment")]
    values = fingerprints.select(
        "fingerprint", F.explode(segments["segment"]).alias("segment")
    )
    values = values.withColumn(
        "value", F.col("fingerprint").bitwiseAND(F.col("segment"))
    )
    join_keys = ["segment", "value"]
    hot_keys = materialize(
        values.groupBy(*join_keys).count().filter(F.col("count") > crowd)
    )

    variants = (
        values.join(hot_keys, join_keys, "anti")
        .select(
            "fingerprint", "value", F.posexplode(wildcards).alias("number", "wildcard")
        )
        .withColumn("variant", F.col("value").bitwiseOR(F.col("wildcard")))
    )
    first = variants.alias("first")
    second = variants.alias("second")
    src = F.col("first.fingerprint")
    dst = F.col("second.fingerprint")
    # Equal segments match on every variant, so keep only the first to avoid duplicate pairs.
    is_first_match = (F.col("first.value") != F.col("second.value")) | (
        F.col("first.number") == 0
    )
    pairs = (
        _shuffle_join(first, second, ["wildcard", "variant"])
        .filter(
            (src < dst)
            & is_first_match
            & (F.bit_count(src.bitwiseXOR(dst)) <= max_distance)
        )
        .select(src.alias("src"), dst.alias("dst"))
    )

    flips = hot_keys.select(
        *join_keys, F.explode(F.array_append(wildcards, 0)).alias("flip")
    )
    neighbour_keys = flips.select(
        "segment", F.col("value").bitwiseXOR(F.col("flip")).alias("value")
    )
    skewed = (
        _shuffle_join(values, neighbour_keys, join_keys, "semi")
        .select("fingerprint")
        .distinct()
    )
    return pairs.unionByName(
        _find_pairs_by_midpoints(materialize(skewed), max_distance)
    ).distinct()


def _shuffle_join(
    left: DataFrame, right: DataFrame, on: list[str], how: str = "inner"
) -> DataFrame:
    """Force a sort-merge join, as Spark's pre-explode size estimates might trigger a broadcast."""
    return left.join(right.hint("merge"), on, how)


def _find_pairs_by_midpoints(fingerprints: DataFrame, max_distance: int) -> DataFrame:
    """Pair fingerprints that become equal when each flips up to half of the allowed bits."""

    def generate_midpoints(col_name: str, max_flips: int) -> DataFrame:
        flip_mask = F.explode(
            _mask_combinations(range(_BITS), range(max_flips + 1))
        ).alias("flip")
        flips = fingerprints.select(F.col("fingerprint").alias(col_name), flip_mask)
        return flips.select(
            col_name, F.col(col_name).bitwiseXOR(F.col("flip")).alias("midpoint")
        )

    half = max_distance // 2
    joined = _shuffle_join(
        generate_midpoints("src", half),
        generate_midpoints("dst", max_distance - half),
        ["midpoint"],
    )
    return joined.filter(F.col("src") < F.col("dst")).select("src", "dst")


def _materialize_fingerprints(docs: DataFrame, shingle_words: int) -> DataFrame:
    fingerprint = simhash("text", shingle_words).alias("fingerprint")
    return materialize(docs.select(document_key().alias("key"), "doc_id", fingerprint))


def _find_representatives(fingerprints: DataFrame, max_distance: int) -> DataFrame:
    """Map each distinct fingerprint to `leader`, the first document in its connected component."""
    sort_key = F.struct(F.isnull("doc_id").alias("lacks_id"), "doc_id", "key")
    first_docs = materialize(
        fingerprints.groupBy("fingerprint").agg(F.min(sort_key).alias("first"))
    )
    components = connected_components(find_hamming_pairs(first_docs, max_distance))
    components = components.withColumnRenamed("node", "fingerprint")
    members = components.join(first_docs, "fingerprint")
    representatives = materialize(
        members.groupBy("group").agg(F.min("first").alias("leader"))
    )
    joined = first_docs.join(
        components.join(representatives, "group"), "fingerprint", "left"
    )
    return materialize(
        joined.select("fingerprint", F.coalesce("leader", "first").alias("leader"))
    )


def _compute_fingerprint(text: bytes, shingle_words: int) -> int:
    words = text.lower().split()
    shifted = (
        islice(words, offset, None) for offset in range(min(shingle_words, len(words)))
    )
    shingles = map(b" ".join, zip(*shifted))
    hashes = np.fromiter(map(xxh64_intdigest, shingles, repeat(_SHINGLE_SEED)), "<u8")
    bit_counts = np.zeros(_BITS, np.int64)
    for start in range(0, len(hashes), _SHINGLE_BATCH_SIZE):
        bits = np.unpackbits(hashes[start : start + _SHINGLE_BATCH_SIZE].view(np.uint8))
        bit_counts += bits.reshape(-1, _BITS).sum(axis=0, dtype=np.uint16)
    return int(np.packbits(2 * bit_counts > len(hashes)).view("<i8")[0])


def _bits_to_signed_long(bits: Iterable[int]) -> int:
    return sum(-(1 << bit) if bit == _BITS - 1 else 1 << bit for bit in bits)


def _mask(bits: Iterable[int]) -> Column:
    return F.lit(_bits_to_signed_long(bits)).cast("long")


def _mask_combinations(bits: Iterable[int], sizes: Iterable[int]) -> Column:
    """Return an array of bitmasks, one per combination of `bits` of each size in `sizes`."""
    masks = (
        _bits_to_signed_long(subset)
        for size in sizes
        for subset in combinations(bits, size)
    )
    return F.expr(f"array({', '.join(f'{mask}L' for mask in masks)})")
