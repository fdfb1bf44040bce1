"""Document fingerprinting with the winnowing algorithm, using only Spark array functions.

See Schleimer, Wilkerson and Aiken, "Winnowing: local algorithms for document fingerprinting", 2003.
"""

from collections.abc import Callable

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from kickstand.llm.documents import bind_once, split_words


def with_fingerprints(
    docs: DataFrame, ngram_size: int = 5, window_size: int = 8
) -> DataFrame:
    """Add a `fingerprint` column by applying `winnow` to `text`. Requires no shuffle."""
    return docs.withColumn("fingerprint", winnow("text", ngram_size, window_size))


def winnow(text: Column | str, ngram_size: int = 5, window_size: int = 8) -> Column:
    """Compute a fingerprint: an array of (`position`, `hash`) structs in text order.

    Hashes every word n-gram and selects the minimum of each window of `window_size` hashes, taking
    the rightmost on ties. Two texts that share `ngram_size + window_size - 1` consecutive words
    are guaranteed to share a hash, and about `2 / (window_size + 1)` of the hashes are retained.
    Positions are zero-based word offsets.

    A text with fewer than `window_size` hashes is treated as one window, and a text with fewer
    than `ngram_size` words as one n-gram. Null text or text without words yields an empty array.
    """
    if ngram_size < 1 or window_size < 1:
        raise ValueError("gram_words and window must be at least 1")

    def select_minima(hashes: Column) -> Column:
        return F.transform(
            F.array_distinct(_rightmost_minima(hashes, window_size)),
            lambda position: F.struct(
                position.alias("position"), hashes[position].alias("hash")
            ),
        )

    word_hashes = F.transform(split_words(text), lambda word: F.xxhash64(word))
    return bind_once(
        bind_once(word_hashes, lambda words: _ngram_hashes(words, ngram_size)),
        select_minima,
    )


def jaccard_similarity(first: Column, second: Column) -> Column:
    """Return the Jaccard similarity of two fingerprints' hash sets, or 1 if both are empty."""
    intersection_size = F.size(F.array_intersect(first["hash"], second["hash"]))
    union_size = F.size(F.array_union(first["hash"], second["hash"]))
    return F.coalesce(F.try_divide(intersection_size, union_size), F.lit(1.0))


def matching_positions(first: Column, second: Column) -> Column:
    """Return the earliest position in each fingerprint of every hash they share.

    The result is an array of (`first`, `second`) structs ordered by `first`, and is empty if no
    hash is shared. Entries are sorted together to avoid a pairwise comparison.
    """

    def encode_positions(fingerprint: Column, sign: int) -> Column:
        def encode_entry(entry: Column) -> Column:
            return F.struct(
                entry["hash"].alias("hash"),
                (sign * (entry["position"] + 1)).alias("at"),
            )

        return F.transform(fingerprint, encode_entry)

    # Negating the first text's positions makes a hash's earliest entries from both texts adjacent.
    def match_adjacent(left: Column, right: Column) -> Column:
        is_match = (
            (left["hash"] == right["hash"]) & (left["at"] < 0) & (right["at"] > 0)
        )
        positions = F.struct(
            (-left["at"] - 1).alias("first"), (right["at"] - 1).alias("second")
        )
        return F.when(is_match, positions)

    sorted_entries = F.sort_array(
        F.concat(encode_positions(first, -1), encode_positions(second, 1))
    )
    matches = bind_once(
        sorted_entries, lambda arr: _zip_with_offset(arr, arr, 1, match_adjacent)
    )
    return F.sort_array(F.array_compact(matches))


def format_fingerprint(fingerprint: Column) -> Column:
    """Format a fingerprint as space-separated `position:hash` pairs with hexadecimal hashes."""
    pairs = F.transform(
        fingerprint,
        lambda entry: F.concat_ws(":", entry["position"], F.hex(entry["hash"])),
    )
    return F.array_join(pairs, " ")


def _ngram_hashes(word_hashes: Column, ngram_size: int) -> Column:
    """Compute each n-gram's cyclic polynomial hash, extending all n-grams by one word per step."""

    def update_hash(ngram_hash: Column, word_hash: Column) -> Column:
        rotated = F.shiftleft(ngram_hash, 1).bitwiseOR(
            F.shiftrightunsigned(ngram_hash, 63)
        )
        return F.coalesce(rotated.bitwiseXOR(word_hash), ngram_hash)

    hashes = word_hashes
    for offset in range(1, ngram_size):
        hashes = _zip_with_offset(hashes, word_hashes, offset, update_hash)
    return _drop_partial_windows(hashes, F.size(word_hashes), ngram_size)


def _rightmost_minima(hashes: Column, window_size: int) -> Column:
    """Find the position of each window's rightmost minimum, doubling the search width per step."""

    def argmin(left: Column, right: Column) -> Column:
        return F.when(hashes[right] <= hashes[left], right).otherwise(left)

    def widen(min_positions: Column, step: int) -> Column:
        return bind_once(
            min_positions, lambda arr: _zip_with_offset(arr, arr, step, argmin)
        )

    min_positions, width = F.transform(hashes, lambda _, position: position), 1
    while width < window_size:
        step = min(width, window_size - width)
        min_positions, width = widen(min_positions, step), width + step
    return _drop_partial_windows(min_positions, F.size(hashes), window_size)


def _zip_with_offset(
    left: Column,
    right: Column,
    offset: int,
    combine: Callable[[Column, Column], Column],
) -> Column:
    """Combine `left[i]` with `right[i + offset]`, using null past the end of `right`."""
    return F.zip_with(left, F.slice(right, offset + 1, F.size(right)), combine)


def _drop_partial_windows(results: Column, size: Column, width: int) -> Column:
    """Drop the results of incomplete trailing windows, always keeping the first result."""
    return F.slice(results, 1, F.greatest(size - width + 1, F.lit(1)))
