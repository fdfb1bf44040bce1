"""Aggregate and window expressions shared across reports."""

from pyspark.sql import Column, Window
from pyspark.sql import functions as F

from kickstand.schema import MINUTES, TOTAL_MINUTES_TYPE


def total(column: Column | str) -> Column:
    """Sum `column`, returning zero for empty or all-null input."""
    return F.coalesce(F.sum(column), F.lit(0))


def sum_if(condition: Column, column: str) -> Column:
    """Sum `column` over the rows that satisfy `condition`."""
    return total(F.when(condition, F.col(column)))


def total_minutes(minutes: Column | str = MINUTES) -> Column:
    """Return the exact sum of ride durations."""
    return total(minutes).cast(TOTAL_MINUTES_TYPE).alias("total_minutes")


def share_of_group_total(column: str, *keys: str) -> Column:
    """Return each row's fraction of its group total.

    Intended for pre-aggregated rows, since each window partition is processed by a single task.
    """
    return F.col(column) / F.sum(column).over(Window.partitionBy(*keys))


def most_frequent(value_col: str, count_col: str) -> Column:
    """Return the non-null value with the highest count, breaking ties by smallest value."""
    return F.min(
        F.when(F.isnotnull(value_col), F.struct(-F.col(count_col), value_col))
    )[value_col]
