"""Value counts, ranking and top-k selection, globally or per group."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from kickstand.operators.joins import join_null_safe


def station_counts(rides: DataFrame, column: str) -> DataFrame:
    """Count each value of `column` as `count_station`, sorted by count descending, then by name."""
    counts = rides.groupBy(column).agg(F.count(column).alias("count_station"))
    return counts.orderBy(F.desc("count_station"), column)


def top_stations(rides: DataFrame, column: str, k: int = 10) -> DataFrame:
    """Return the top `k` of `station_counts`. Each task keeps `k` rows, avoiding a full sort."""
    return station_counts(rides, column).limit(k)


def top_per_group(
    df: DataFrame,
    keys: Sequence[str],
    order_by: Sequence[Column | str],
    k: int,
    rank_col: str,
) -> DataFrame:
    """Return the top `k` rows of each group, numbered from 1 in `rank_col`.

    Spark pushes the limit below the shuffle, so each task emits at most `k` rows per group.
    """
    row_number = F.row_number().over(Window.partitionBy(*keys).orderBy(*order_by))
    return df.withColumn(rank_col, row_number).filter(F.col(rank_col) <= k)


def rank_by_count(
    df: DataFrame, keys: Sequence[str], count_col: str, rank_col: str
) -> DataFrame:
    """Add `rank_col`, ranking each group by `count_col` descending with SQL `RANK` semantics.

    Only a group's distinct counts are sorted. If they sum to n, there are at most sqrt(2n) of
    them, regardless of the number of rows in the group.
    """
    window = Window.partitionBy(*keys).orderBy(F.desc(count_col))
    num_preceding = F.sum("_tied").over(window) - F.col("_tied")
    ranks = (
        df.groupBy(*keys, count_col)
        .agg(F.count("*").alias("_tied"))
        .select(*keys, count_col, (num_preceding + 1).cast("int").alias(rank_col))
    )
    return join_null_safe(df, ranks, [*keys, count_col])


def latest_per_key(
    df: DataFrame, keys: Sequence[str], order_by: Sequence[str], *aggs: Column
) -> DataFrame:
    """Return the row with the greatest `order_by` for each key, plus any additional `aggs`.

    As an aggregation, this supports streaming and reduces a hot key to one row per task before
    the shuffle.
    """
    value_cols = [name for name in df.columns if name not in keys]
    latest = F.max_by(F.struct(*value_cols), F.struct(*order_by)).alias("_latest")
    grouped = df.groupBy(*keys).agg(latest, *aggs)
    output_cols = (name if name in keys else f"_latest.{name}" for name in df.columns)
    return grouped.select(*output_cols, *grouped.columns[len(keys) + 1 :])
