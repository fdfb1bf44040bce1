"""A blocked Bloom filter stored as a DataFrame, so it can scale beyond one machine's memory.

Each row is a block of eight 64-bit words. A key hashes to one block and sets one bit in each of its
words, so building the filter takes one aggregation by block and a lookup takes one equi-join.
See Putze, Sanders and Singler, "Cache-, hash- and space-efficient Bloom filters", 2007.
"""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from kickstand.functions.conditions import all_of, is_true

# Caps a broadcast filter's bit array at 32 MiB, enough for 21 million keys.
BROADCAST_BLOCKS = 2**19

# Just under 13 bits per key, for a false positive rate of about 0.4%.
_KEYS_PER_BLOCK = 40
_WORDS = tuple(f"word_{i}" for i in range(8))


def build_bloom_filter(df: DataFrame, column: str) -> DataFrame:
    """Build a Bloom filter from the non-null values of `column`.

    Each row holds a `block` index, the block's words and the total `block_count`.
    """
    keys = df.select(column).dropna()
    distinct_count = keys.agg(F.approx_count_distinct(column, 0.03)).first()[0]
    return _build_filter_blocks(keys, column, distinct_count // _KEYS_PER_BLOCK + 1)


def with_membership_flag(
    df: DataFrame, column: str, bloom_filter: DataFrame, flag_column: str
) -> DataFrame:
    """Add `flag_column`, which is true if the key may be in the filter and false for null keys.

    False positives are possible, but false negatives are not.
    """
    first_row = bloom_filter.select("block_count").first()
    block = _block(column, first_row.block_count if first_row else 1)
    might_contain = all_of(
        F.col(word).bitwiseAND(mask) != 0 for word, mask in _bit_masks(column).items()
    )
    joined = df.filter(F.isnotnull(column)).join(
        bloom_filter, block == F.col("block"), "left"
    )
    null_key_df = df.filter(F.isnull(column)).withColumn(flag_column, F.lit(False))
    return joined.select(*df.columns, is_true(might_contain).alias(flag_column)).union(
        null_key_df
    )


def split_by_bloom_filter(
    df: DataFrame,
    keys: DataFrame,
    column: str,
    max_blocks: int = BROADCAST_BLOCKS,
    key_count: int | None = None,
) -> tuple[DataFrame, DataFrame]:
    """Split `df`, without shuffling it, into rows whose `column` may be in `keys` and the rest.

    The filter is broadcast and capped at `max_blocks` blocks. Exceeding its capacity adds false
    positives to the first DataFrame. The second never contains a matching row.

    Pass `key_count`, if known, to avoid an extra scan of `keys`. It only sizes the filter.
    """
    if key_count is None:
        key_count = keys.count()
    block_count = min(key_count // _KEYS_PER_BLOCK + 1, max_blocks)
    blocks = F.broadcast(_build_filter_blocks(keys, column, block_count))
    conditions = [F.isnotnull(column), _block(column, block_count) == blocks["block"]]
    conditions += (
        blocks[word].bitwiseAND(mask) != 0 for word, mask in _bit_masks(column).items()
    )
    return df.join(blocks, conditions, "semi"), df.join(blocks, conditions, "anti")


def _build_filter_blocks(keys: DataFrame, column: str, block_count: int) -> DataFrame:
    return keys.groupBy(_block(column, block_count).alias("block")).agg(
        *(F.bit_or(mask).alias(word) for word, mask in _bit_masks(column).items()),
        F.lit(block_count).cast("long").alias("block_count"),
    )


def _block(column: str, block_count: int) -> Column:
    return F.pmod(F.xxhash64(F.lit("block"), column), F.lit(block_count))


def _bit_masks(column: str) -> dict[str, Column]:
    digest = F.xxhash64(F.lit("bits"), column)
    one = F.lit(1).cast("long")
    shifts = (
        F.shiftright(digest, 6 * n).bitwiseAND(63).cast("int")
        for n in range(len(_WORDS))
    )
    return {
        word: F.call_function("shiftleft", one, shift)
        for word, shift in zip(_WORDS, shifts)
    }
