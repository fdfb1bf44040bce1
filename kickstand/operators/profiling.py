"""Schema-agnostic data profiling: duplicate, null and value counts."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from kickstand.functions.conditions import all_of


def duplicate_rows(df: DataFrame, columns: Sequence[str], id_column: str) -> DataFrame:
    """Return the combinations of `columns` that occur more than once, with their `count`.

    The result is sorted by `id_column`, which must be one of `columns`. Duplicates are partially
    aggregated before the shuffle.
    """
    duplicates = df.groupBy(*columns).count().filter(F.col("count") > 1)
    # A sort reads its input twice. Shuffle first so it rereads only the duplicates, not all groups.
    return duplicates.hint("rebalance").orderBy(F.asc_nulls_last(id_column))


def null_counts(df: DataFrame, columns: Sequence[str]) -> DataFrame:
    """Return a single row with the null count of each column, as `<column>_count`."""
    return df.agg(
        *(F.count_if(F.isnull(name)).alias(f"{name}_count") for name in columns)
    )


def null_patterns(df: DataFrame, columns: Sequence[str]) -> DataFrame:
    """Return the row `count` for each observed combination of null and non-null `columns`."""
    return df.groupBy(
        *(F.isnull(name).alias(f"{name}_is_null") for name in columns)
    ).count()


def null_pattern_sample(
    df: DataFrame, null: Sequence[str], not_null: Sequence[str], limit: int = 10
) -> DataFrame:
    """Return the first `limit` rows matching the null pattern, sorted for determinism."""
    pattern = all_of([*map(F.isnull, null), *map(F.isnotnull, not_null)])
    return df.filter(pattern).orderBy(*map(F.asc_nulls_last, df.columns)).limit(limit)


def count_where(df: DataFrame, condition: Column) -> DataFrame:
    """Return a single row with the `count` of rows matching `condition`."""
    return df.filter(condition).groupBy().count()


def value_counts(df: DataFrame, columns: Sequence[str]) -> DataFrame:
    """Count each `value` per `column`, including nulls. The columns must have the same type."""
    return (
        df.unpivot([], list(columns), "column", "value")
        .groupBy("column", "value")
        .count()
    )
