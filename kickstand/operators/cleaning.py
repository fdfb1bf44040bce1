"""Trip cleaning steps and the pipeline that chains them.

Every step works row by row and leaves existing columns unchanged. The pipeline runs as a single
stage without a shuffle, and also supports streaming DataFrames.
"""

from collections.abc import Sequence
from functools import cache

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from kickstand.functions.conditions import exceeds, none_like
from kickstand.functions.names import first_pass, strip_prefix
from kickstand.functions.rides import is_located, is_regular, ride_minutes
from kickstand.functions.times import month_label, weekday_label
from kickstand.rules import OUT_OF_STATION, STANDARD, CleaningOptions
from kickstand.schema import (
    ENDS,
    MINUTES,
    NAME_COLUMNS,
    STATION_COLUMNS,
    RideEnd,
    check_reserved_columns,
)

FILLED_COLUMNS = tuple(f"{column}_1" for column in STATION_COLUMNS)
FIRST_PASS_COLUMNS = tuple(f"{column}_2" for column in NAME_COLUMNS)
SECOND_PASS_COLUMNS = tuple(f"{column}_3" for column in NAME_COLUMNS)
TIME_FIELDS = ("day_of_week", "month", "start_hour", "end_hour", MINUTES)
ADDED_COLUMNS = (
    *FILLED_COLUMNS,
    *FIRST_PASS_COLUMNS,
    *SECOND_PASS_COLUMNS,
    *TIME_FIELDS,
)


def require_endpoints(
    trips: DataFrame, endpoints: tuple[RideEnd, ...] = ENDS
) -> DataFrame:
    """Keep rides where every endpoint has a station name, a station ID or both coordinates."""
    return trips.filter(is_located(endpoints))


def exclude_category(df: DataFrame, column: str, value: str) -> DataFrame:
    """Drop rows where `column` equals `value` or is null."""
    return df.filter(F.col(column) != value)


def exclude_like(
    df: DataFrame,
    columns: Sequence[str],
    patterns: Sequence[str],
    keep_null: bool = False,
) -> DataFrame:
    """Drop rows where any of `columns` matches a LIKE pattern or, unless `keep_null`, is null."""
    return df.filter(none_like(columns, patterns, keep_null))


def min_duration(
    rides: DataFrame, minutes: int = 1, inclusive: bool = False
) -> DataFrame:
    """Keep rides whose rounded duration exceeds `minutes`, or equals it if `inclusive`."""
    return rides.filter(exceeds(F.col(MINUTES), minutes, inclusive))


def fill_placeholder(
    df: DataFrame,
    columns: Sequence[str] = STATION_COLUMNS,
    value: str = OUT_OF_STATION,
    suffix: str = "_1",
) -> DataFrame:
    """Add a copy of each column with nulls replaced by `value`. Empty strings are unchanged."""
    return df.withColumns(
        {name + suffix: F.coalesce(name, F.lit(value)) for name in columns}
    )


def with_clean_names(
    trips: DataFrame, options: CleaningOptions = STANDARD
) -> DataFrame:
    """Add null-filled station names and IDs (`_1`), and the names after each pass (`_2`, `_3`)."""
    first_pass_exprs, second_pass_exprs = _name_passes(options)
    filled = fill_placeholder(trips, value=options.placeholder)
    return filled.withColumns(first_pass_exprs).withColumns(second_pass_exprs)


def with_time_fields(
    trips: DataFrame, options: CleaningOptions = STANDARD
) -> DataFrame:
    """Add the start weekday and month, the start and end hours, and the duration."""
    return trips.withColumns(_time_fields(options))


def regular_rides(trips: DataFrame, options: CleaningOptions = STANDARD) -> DataFrame:
    """Apply all cleaning filters except the duration filter."""
    return trips.filter(is_regular(options))


def clean(trips: DataFrame, options: CleaningOptions = STANDARD) -> DataFrame:
    """Drop invalid rides and append the 13 `ADDED_COLUMNS`. Rows are not deduplicated.

    Extra input columns pass through, but a name that collides with an added column is an error.
    """
    check_reserved_columns(trips, ADDED_COLUMNS, "cleaning")
    return (
        trips.transform(regular_rides, options)
        .transform(with_clean_names, options)
        .transform(with_time_fields, options)
        .transform(min_duration, options.minimum_minutes, options.inclusive_minimum)
    )


@cache
def _name_passes(
    options: CleaningOptions,
) -> tuple[dict[str, Column], dict[str, Column]]:
    first_pass_exprs = {
        f"{name}_2": first_pass(f"{name}_1", options) for name in NAME_COLUMNS
    }
    second_pass_exprs = {
        f"{name}_3": strip_prefix(F.col(f"{name}_2"), options.rack_prefix)
        for name in NAME_COLUMNS
    }
    return first_pass_exprs, second_pass_exprs


@cache
def _time_fields(options: CleaningOptions) -> dict[str, Column]:
    return {
        "day_of_week": weekday_label("started_at"),
        "month": month_label("started_at"),
        "start_hour": F.hour("started_at"),
        "end_hour": F.hour("ended_at"),
        MINUTES: ride_minutes(options),
    }
