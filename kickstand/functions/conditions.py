"""Combinators for conditions over several columns. They follow SQL's three-valued logic."""

from collections.abc import Iterable, Sequence
from functools import reduce
from operator import and_, or_

from pyspark.sql import Column
from pyspark.sql import functions as F


def any_of(conditions: Iterable[Column]) -> Column:
    """Combine conditions with OR, returning false for empty input."""
    return reduce(or_, list(conditions) or [F.lit(False)])


def all_of(conditions: Iterable[Column]) -> Column:
    """Combine conditions with AND, returning true for empty input."""
    return reduce(and_, list(conditions) or [F.lit(True)])


def indicator(condition: Column) -> Column:
    """Return 1 where the condition is true and 0 otherwise, for counting with a sum."""
    return F.when(condition, 1).otherwise(0)


def is_true(condition: Column) -> Column:
    """Coalesce a null condition to false so that it can be negated safely."""
    return F.coalesce(condition, F.lit(False))


def case_when(
    cases: Iterable[tuple[Column, object]], otherwise: object = None
) -> Column:
    """Build a flat CASE expression that returns the value of the first matching case."""
    expr = None
    for condition, value in cases:
        expr = F.when(condition, value) if expr is None else expr.when(condition, value)
    return F.lit(otherwise) if expr is None else expr.otherwise(otherwise)


def matching_condition_names(conditions: dict[str, Column]) -> Column:
    """Return the comma-separated names of the true conditions, in input order."""
    return F.concat_ws(
        ",", *(F.when(condition, name) for name, condition in conditions.items())
    )


def any_null(columns: Sequence[str]) -> Column:
    """Check whether any of the columns is null."""
    return any_of(F.isnull(column) for column in columns)


def any_like(columns: Sequence[str], patterns: Sequence[str]) -> Column:
    """Check whether any column matches any LIKE pattern."""
    return any_of(
        F.col(column).like(pattern) for column in columns for pattern in patterns
    )


def none_like(
    columns: Sequence[str], patterns: Sequence[str], keep_null: bool = False
) -> Column:
    """Check that no column matches a LIKE pattern. Nulls fail the check unless `keep_null`."""
    matched = any_like(columns, patterns)
    return ~is_true(matched) if keep_null else ~(any_null(columns) | matched)


def exceeds(value: Column, minimum: float, inclusive: bool = False) -> Column:
    """Check whether `value > minimum`, or `value >= minimum` if `inclusive`."""
    return value >= minimum if inclusive else value > minimum
