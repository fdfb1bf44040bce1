"""Exact similarity self-join of strings within an edit distance of two.

Split the shorter string of a matching pair into four segments. The edits affect at most two of
them, and the others appear in the longer string, shifted by at most one position relative to its
start or end. Each string is therefore indexed by the blocking keys formed by omitting two segments,
and probes with the keys that it could share with a string up to two characters shorter.

A hot key, such as a common prefix, would produce a quadratic number of pairs. Instead of being
joined, its bucket is split recursively by applying the same scheme to the two omitted segments.
"""

from collections.abc import Callable
from functools import reduce
from itertools import combinations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from kickstand.operators.reshape import compute_once, stack
from kickstand.sources.scratch import materialize

MAX_EDITS = 2
_SEGMENTS = 4

# Spark's `levenshtein` takes quadratic time even with a threshold, so use it only on short strings.
_SHORT_TEXT_LENGTH = 64


def find_similar_pairs(
    df: DataFrame, column: str, max_bucket_size: int = 100
) -> DataFrame:
    """Return all pairs `text_a` < `text_b` of distinct strings with an edit `distance` of 1 or 2.

    Edits are counted in code points. Buckets larger than `max_bucket_size` are split instead of
    compared pairwise; this threshold does not affect the result.
    """
    # Each string explodes into about 40 entries, so partitioning by input size gives too few tasks.
    num_partitions = df.sparkSession.sparkContext.defaultParallelism
    entries = _build_initial_entries(
        df.select(F.col(column).alias("text")).repartition(num_partitions, "text")
    )
    candidates = []
    while True:
        entries = materialize(_split_buckets(entries))
        oversized = materialize(_find_oversized_buckets(entries, max_bucket_size))
        candidates.append(
            _generate_candidate_pairs(entries.join(oversized, "bucket", "anti"))
        )
        if oversized.isEmpty():
            break
        entries = _strip_common_affixes(entries.join(oversized, "bucket", "semi"))

    is_short = F.length("text_a") <= _SHORT_TEXT_LENGTH
    distance = F.when(is_short, F.levenshtein("text_a", "text_b", MAX_EDITS))
    pairs = compute_once(reduce(DataFrame.union, candidates), distance=distance)
    return _verify_long_pairs(
        pairs.filter(F.isnull("distance") | (F.col("distance") > 0)).distinct()
    )


def _build_initial_entries(texts: DataFrame) -> DataFrame:
    """Build one index entry per string, plus probe entries for matches `surplus` characters shorter.

    `seeks` marks the probe entries. `rest` is the unmatched part of the string, and `size` is the
    length of that part in the indexed string.
    """
    entry_types = [
        (False, 0),
        *((True, length_diff) for length_diff in range(MAX_EDITS + 1)),
    ]
    entries = texts.select(
        "text",
        stack(
            *(
                {"seeks": F.lit(is_probe), "surplus": F.lit(diff)}
                for is_probe, diff in entry_types
            )
        ),
    )
    size = F.length("text") - F.col("surplus")
    entries = entries.withColumns(
        {"rest": F.col("text"), "size": size, "bucket": F.xxhash64(size)}
    )
    return entries.filter(F.col("size") >= 0)


def _split_buckets(entries: DataFrame) -> DataFrame:
    """Explode each entry into one sub-bucket per way of omitting two segments from its `rest`."""
    variants = (
        {"first": F.lit(first), "second": F.lit(second), "shift": F.lit(shift)}
        for first, second in combinations(range(_SEGMENTS), 2)
        for shift in (-1, 0, 1)
    )
    first, second, shift, length_diff = map(
        F.col, ("first", "second", "shift", "surplus")
    )

    def segment_start(segment: Column) -> Column:
        return F.floor(segment * F.col("size") / _SEGMENTS).cast("int")

    def slice_rest(start: Column, stop: Column) -> Column:
        return F.substring("rest", start + 1, stop - start)

    # The first segment grows by `shift` and the second by the rest of `length_diff`, one edit each.
    # Adjacent segments have nothing between them, so one shift covers both edits at any position.
    is_valid_shift = (
        F.when(~F.col("seeks"), shift == 0)
        .when(second == first + 1, shift == F.least(length_diff, F.lit(1)))
        .otherwise(F.abs(length_diff - shift) <= 1)
    )
    a = segment_start(first)
    b = segment_start(first + 1) + shift
    c = segment_start(second) + shift
    d = segment_start(second + 1) + length_diff
    key_parts = (
        slice_rest(F.lit(0), a),
        slice_rest(b, c),
        slice_rest(d, F.length("rest")),
    )
    return (
        entries.select("*", stack(*variants))
        .filter(is_valid_shift & (a <= b) & (c <= d))
        .select(
            "text",
            "seeks",
            "surplus",
            F.concat(slice_rest(a, b), slice_rest(c, d)).alias("rest"),
            (b - a + d - c - length_diff).alias("size"),
            F.xxhash64("bucket", first, second, *key_parts).alias("bucket"),
        )
        .distinct()
    )


def _find_oversized_buckets(entries: DataFrame, max_bucket_size: int) -> DataFrame:
    """Return the buckets to split, skipping any with `size` <= 2, whose indexed strings all match."""
    smaller_side = F.least(F.count_if("seeks"), F.count_if(~F.col("seeks")))
    sizes = (
        entries.filter(F.col("size") > MAX_EDITS)
        .groupBy("bucket")
        .agg(smaller_side.alias("n"))
    )
    return sizes.filter(F.col("n") > max_bucket_size).select("bucket")


def _strip_common_affixes(entries: DataFrame) -> DataFrame:
    """Strip each bucket's common prefix and suffix from `rest`, which preserves edit distances.

    Splitting alone would only halve the shared text, while multiplying the entries on each pass.
    """

    def common_prefix_length(text: Column) -> Column:
        return _common_affix_length(F.min(text), F.max(text), F.left)

    rest, size, prefix_len, suffix_len = map(F.col, ("rest", "size", "head", "tail"))
    affix_lengths = entries.groupBy("bucket").agg(
        common_prefix_length(rest).alias("head"),
        common_prefix_length(F.reverse(rest)).alias("tail"),
    )
    strip_len = F.least(prefix_len + suffix_len, size)
    stripped_cols = {
        "rest": F.substring(rest, prefix_len + 1, F.length(rest) - strip_len),
        "size": size - strip_len,
    }
    return entries.join(materialize(affix_lengths), "bucket").withColumns(stripped_cols)


def _generate_candidate_pairs(entries: DataFrame) -> DataFrame:
    indexed = entries.filter(~F.col("seeks")).select(
        "bucket", F.col("text").alias("partner")
    )
    pairs = (
        entries.filter("seeks")
        .join(indexed, "bucket")
        .filter(F.col("text") != F.col("partner"))
    )
    return pairs.select(
        F.least("text", "partner").alias("text_a"),
        F.greatest("text", "partner").alias("text_b"),
    )


def _verify_long_pairs(pairs: DataFrame) -> DataFrame:
    """Compute each null `distance` in near-linear time, and drop pairs where it exceeds 2.

    With their common prefix and suffix removed, two strings differ at the first and last position.
    That accounts for both edits, so everything in between must be equal.
    """
    a = F.col("core_a")
    b = F.col("core_b")
    affix_len = F.col("shared")
    needs_distance = F.isnull("distance")

    def trim_variants(core: Column) -> Column:
        trims = ((left, right) for left in (0, 1) for right in (0, 1))
        return F.array(
            *(F.substring(core, 1 + i, F.length(core) - i - j) for i, j in trims)
        )

    stripped = (
        pairs.withColumns(
            {f"core_{x}": F.when(needs_distance, F.col(f"text_{x}")) for x in "ab"}
        )
        .withColumn("shared", _common_affix_length(a, b, F.left))
        .withColumns(
            {"core_a": F.substr(a, affix_len + 1), "core_b": F.substr(b, affix_len + 1)}
        )
        .withColumn("shared", _common_affix_length(a, b, F.right))
        .withColumn("core_a", F.left(a, F.length(a) - affix_len))
        .withColumn("core_b", F.left(b, F.length(b) - affix_len))
    )
    is_single_edit = F.greatest(F.length(a), F.length(b)) == 1
    edits = F.when(is_single_edit, 1).when(
        F.arrays_overlap(trim_variants(a), trim_variants(b)), 2
    )
    distances = compute_once(stripped, edits=F.coalesce("distance", edits))
    return distances.select(
        "text_a", "text_b", F.col("edits").alias("distance")
    ).dropna()


def _common_affix_length(
    a: Column, b: Column, affix_fn: Callable[[Column, Column], Column]
) -> Column:
    """Find the common prefix (`F.left`) or suffix (`F.right`) length by binary search."""
    max_len = F.least(F.length(a), F.length(b))

    def extend_match(acc: Column, exponent: Column) -> Column:
        next_len = F.least(acc + F.pow(2, exponent).cast("int"), max_len)
        return F.when(
            affix_fn(a, next_len) == affix_fn(b, next_len), next_len
        ).otherwise(acc)

    return F.aggregate(
        F.sequence(F.ceil(F.log2(max_len + 1)), F.lit(0)), F.lit(0), extend_match
    )
