"""Window calculations over groups that are too large for a single task.

A regular window sends an entire group to one task. These operators split each group into
consecutive blocks, identified by the `BLOCK` column. Windows run within blocks in parallel, and
only one summary row per block is carried forward to the later blocks of its group.

The block id can be any expression that is non-decreasing in the sort order, such as the hour of
a timestamp. A null block id means the group is not split. Group keys must not be null.
"""

from collections.abc import Callable, Mapping, Sequence

from pyspark.sql import Column, DataFrame, Window, WindowSpec
from pyspark.sql import functions as F

from kickstand.sources.scratch import materialize

BLOCK = "_block"

# Groups with at most this many rows are not split.
LONG_GROUP_ROWS = 50_000

Order = Sequence[Column | str]


def assign_range_blocks(df: DataFrame, order_by: Order) -> DataFrame:
    """Range-partition rows on `order_by` into similarly sized blocks, whatever the distribution.

    Range boundaries come from a random sample, so the result is materialized to keep them stable.
    """
    return materialize(
        df.repartitionByRange(*order_by).withColumn(BLOCK, F.spark_partition_id())
    )


def split_long_groups(
    df: DataFrame, key: str, order_by: Order, max_rows: int = LONG_GROUP_ROWS
) -> DataFrame:
    """Split only groups larger than `max_rows` into blocks, avoiding the overhead for the rest."""
    unsplit_df = df.withColumn(BLOCK, F.lit(None).cast("int"))
    skewed_keys = materialize(
        df.groupBy(key).count().filter(F.col("count") > max_rows).select(key)
    )
    if skewed_keys.isEmpty():
        return unsplit_df
    split_df = assign_range_blocks(df.join(skewed_keys, key, "semi"), [key, *order_by])
    return unsplit_df.join(skewed_keys, key, "anti").unionByName(split_df)


def with_running_totals(
    df: DataFrame, keys: Sequence[str], order_by: Order, amounts: Mapping[str, Column]
) -> DataFrame:
    """Add a per-group running total, including the current row, for each entry in `amounts`."""
    window = _block_window(keys, order_by).rowsBetween(
        Window.unboundedPreceding, Window.currentRow
    )
    summaries = (
        df.filter(F.isnotnull(BLOCK))
        .groupBy(*keys, BLOCK)
        .agg(*(F.sum(amount).alias(name) for name, amount in amounts.items()))
    )
    partial_df = df.withColumns(
        {name: F.sum(amount).over(window) for name, amount in amounts.items()}
    )
    return _combine_with_prior_blocks(
        partial_df,
        summaries,
        keys,
        F.sum,
        lambda total, offset: total + F.coalesce(offset, F.lit(0)),
    )


def with_previous_value(
    df: DataFrame,
    keys: Sequence[str],
    order_by: Order,
    output_col: str,
    value: Column,
    only: Column | None = None,
) -> DataFrame:
    """Add `output_col` with the last non-null `value` from the preceding rows of the group.

    Pass a selective filter as `only` to return just the matching rows. These are materialized
    along with each block's last row, so the blocks are sorted once instead of twice.
    """

    def last_non_null(column: Column | str) -> Column:
        return F.last(column, ignorenulls=True)

    window = _block_window(keys, order_by)
    preceding = window.rowsBetween(Window.unboundedPreceding, -1)
    partial_df = df.withColumns(
        {
            output_col: last_non_null(value).over(preceding),
            "_next": F.lead(BLOCK).over(window),
        }
    )
    is_block_end = F.isnotnull(BLOCK) & F.isnull("_next")
    output_df = partial_df
    if only is not None:
        partial_df = materialize(partial_df.filter(only | is_block_end))
        output_df = partial_df.filter(only)
    summaries = partial_df.filter(is_block_end).select(
        *keys, BLOCK, F.coalesce(value, output_col).alias(output_col)
    )
    return _combine_with_prior_blocks(
        output_df.drop("_next"), summaries, keys, last_non_null, F.coalesce
    )


def _block_window(keys: Sequence[str], order_by: Order) -> WindowSpec:
    return Window.partitionBy(*keys, BLOCK).orderBy(*order_by)


def _combine_with_prior_blocks(
    partial_df: DataFrame,
    summaries: DataFrame,
    keys: Sequence[str],
    agg_fn: Callable[[str], Column],
    combine_fn: Callable[[Column, Column], Column],
) -> DataFrame:
    """Combine each block's partial results with the summaries of all preceding blocks."""
    join_keys = [*keys, BLOCK]
    aliases = {
        name: f"_carried_{name}" for name in summaries.columns if name not in join_keys
    }
    preceding = (
        Window.partitionBy(*keys)
        .orderBy(BLOCK)
        .rowsBetween(Window.unboundedPreceding, -1)
    )
    prior_df = summaries.select(
        *join_keys,
        *(agg_fn(name).over(preceding).alias(alias) for name, alias in aliases.items()),
    )
    return (
        partial_df.join(prior_df, join_keys, "left")
        .withColumns(
            {
                name: combine_fn(F.col(name), F.col(alias))
                for name, alias in aliases.items()
            }
        )
        .select(*partial_df.columns)
    )
