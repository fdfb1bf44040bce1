"""Exact per-group quantiles, computed without shuffling all of a group's rows to one task.

The p-quantile of n values is the value at 1-based position ceil(n * p) in ascending order, with
no interpolation. Using `Fraction` avoids floating-point error in that position.
"""

from collections.abc import Sequence
from fractions import Fraction

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from kickstand.operators.joins import join_null_safe
from kickstand.sources.scratch import materialize

MEDIAN = Fraction(1, 2)

# Buckets per unit of log(1 + |value|) in the two bucketing passes of `continuous_quantile`.
_COARSE_RESOLUTION = 2**12
_FINE_RESOLUTION = 2**30


def histogram(
    df: DataFrame,
    keys: Sequence[str],
    value_col: str,
    *aggs: Column,
    weight: str | None = None,
) -> DataFrame:
    """Build a histogram with one row per group and distinct value, for use with `quantile`.

    Each row has the value's `frequency`, its inclusive `cumulative` frequency, the `group_size`
    and any additional `aggs`. Nulls are not counted. One task processes all of a group's distinct
    values, so cardinality must be bounded: for example, a day has only 144,000 ride durations.
    """
    frequency = F.sum(weight) if weight else F.count(value_col)
    running_window = Window.partitionBy(*keys).orderBy(value_col)
    group_window = running_window.rowsBetween(
        Window.unboundedPreceding, Window.unboundedFollowing
    )
    return (
        df.groupBy(*keys, value_col)
        .agg(frequency.alias("frequency"), *aggs)
        .withColumns(
            {
                "cumulative": F.sum("frequency").over(running_window),
                "group_size": F.sum("frequency").over(group_window),
            }
        )
    )


def quantile(value_col: str, fraction: Fraction = MEDIAN) -> Column:
    """Return an aggregate expression that selects a quantile from a group's `histogram` rows."""
    return F.min(F.when(F.col("cumulative") >= _position(fraction), F.col(value_col)))


def continuous_quantile(
    df: DataFrame,
    keys: Sequence[str],
    value_col: str,
    fraction: Fraction = MEDIAN,
    resolution: int = _COARSE_RESOLUTION,
) -> DataFrame:
    """Compute the per-group quantile of finite, non-null doubles, as `keys` and `value_col`.

    Values may be nearly unique, so this refines a histogram instead of sorting: it counts rows in
    coarse buckets, keeps the bucket containing the target position, repeats with fine buckets,
    and only then ranks individual values. The number of counts per task is bounded by each pass's
    resolution rather than by group size. The first pass's `resolution` does not affect the result,
    and performs best when it spreads a group over many buckets.
    """

    def bucketize(values: DataFrame, buckets_per_unit: int) -> DataFrame:
        signed_log = F.signum(value_col) * F.log1p(F.abs(value_col))
        return values.withColumn("_bucket", F.floor(signed_log * buckets_per_unit))

    def find_target_bucket(
        counts: DataFrame, position: Column, column: str
    ) -> DataFrame:
        position_in_bucket = position - (F.col("cumulative") - F.col("frequency"))
        is_target = position_in_bucket.between(1, F.col("frequency"))
        return counts.filter(is_target).select(
            *keys, column, position_in_bucket.alias("_position")
        )

    def refine(values: DataFrame, column: str) -> DataFrame:
        counts = histogram(values, [*keys, "_position"], column, weight="_rows")
        return find_target_bucket(counts, F.col("_position"), column)

    coarse_df = bucketize(df.select(*keys, value_col), resolution)
    target_buckets = materialize(
        find_target_bucket(
            histogram(coarse_df, keys, "_bucket"), _position(fraction), "_bucket"
        )
    )
    candidates = materialize(
        join_null_safe(coarse_df, target_buckets, [*keys, "_bucket"])
        .groupBy(*keys, "_position", value_col)
        .agg(F.count("*").alias("_rows"))
    )
    fine_df = bucketize(candidates, _FINE_RESOLUTION)
    fine_candidates = join_null_safe(
        fine_df.drop("_position"), refine(fine_df, "_bucket"), [*keys, "_bucket"]
    )
    return refine(fine_candidates, value_col).drop("_position")


def continuous_medians(
    df: DataFrame,
    keys: Sequence[str],
    columns: Sequence[str],
    resolution: int = _COARSE_RESOLUTION,
) -> DataFrame:
    """Compute `median_<column>` per group for all `columns` in the same passes over the data."""
    values = df.unpivot([*keys], [*columns], "_column", "_value")
    medians = continuous_quantile(
        values, [*keys, "_column"], "_value", resolution=resolution
    )

    def pivot_median(column: str) -> Column:
        return F.max(F.when(F.col("_column") == column, F.col("_value"))).alias(
            f"median_{column}"
        )

    return medians.groupBy(*keys).agg(*map(pivot_median, columns))


def _position(fraction: Fraction) -> Column:
    if not 0 < fraction <= 1:
        raise ValueError(f"a quantile must be above 0 and at most 1, not {fraction}")
    numerator, denominator = fraction.as_integer_ratio()
    return F.expr(f"(group_size * {numerator} + {denominator - 1}) div {denominator}")
