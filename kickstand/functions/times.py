"""Calendar fields and durations for timezone-naive timestamps.

These expressions never convert to a timezone-aware timestamp, so the session time zone and DST
have no effect. `date_trunc`, `date_format` and `timestampdiff` do convert, and are avoided.
"""

from collections.abc import Sequence
from datetime import timedelta
from typing import Literal

from pyspark.sql import Column
from pyspark.sql import functions as F

from kickstand.rules import MONTH_LABELS, WEEKDAY_LABELS
from kickstand.schema import MINUTES_TYPE

_MICROS_PER_HUNDREDTH_MINUTE = 600_000
_MICROS_PER_HUNDREDTH_SECOND = 10_000


def date_of(time_col: str) -> Column:
    """Cast the timestamp to a date."""
    return F.col(time_col).cast("date")


def truncate_to_month(time_col: str) -> Column:
    """Return the first day of the month, a cheaper grouping key than `year_month`."""
    return F.trunc(date_of(time_col), "month")


def month_index(time_col: str) -> Column:
    """Return a sequential month number for use in window frames over months."""
    return F.year(time_col) * 12 + F.month(time_col)


def year_month(time_col: str) -> Column:
    """Format the timestamp as yyyy-MM."""
    return F.substring(date_of(time_col).cast("string"), 1, 7)


def truncate_to_hour(time_col: str) -> Column:
    """Truncate the timestamp to the hour."""
    return date_of(time_col).cast("timestamp_ntz") + F.make_dt_interval(
        hours=F.hour(time_col)
    )


def weekday_label(time_col: str, labels: Sequence[str] = WEEKDAY_LABELS) -> Column:
    """Return the weekday label. `labels` must start with Sunday."""
    return F.get(F.lit(list(labels)), F.dayofweek(time_col) - 1)


def month_label(time_col: str, labels: Sequence[str] = MONTH_LABELS) -> Column:
    """Return the month label. `labels` must start with January."""
    return F.get(F.lit(list(labels)), F.month(time_col) - 1)


def seconds_since(origin_date: str, timestamp: Column) -> Column:
    """Return the whole seconds from midnight on `origin_date` to `timestamp`."""
    return (timestamp - F.lit(origin_date).cast("timestamp_ntz")).cast("long")


def time_bucket(time_col: str, width: timedelta) -> Column:
    """Return the timestamp's bucket index. `width` must be a whole number of seconds."""
    return F.floor(seconds_since("0001-01-01", F.col(time_col)) / width.total_seconds())


def elapsed_hours(start: str, end: str) -> Column:
    """Return the unrounded hours from `start` to `end`."""
    return (F.col(end) - F.col(start)).cast("decimal(20,6)").cast("double") / 3600


def duration_minutes(
    start: str, end: str, mode: Literal["clock", "elapsed"] = "clock"
) -> Column:
    """Return the minutes from `start` to `end`, rounded half away from zero to two decimal places.

    "clock" compares the times of day only, so 23:50 to 00:10 gives -1420.
    "elapsed" includes the dates and gives 20.
    """
    if mode not in ("clock", "elapsed"):
        raise ValueError(f"mode must be 'clock' or 'elapsed', not {mode!r}")
    interval = F.col(end) - F.col(start)
    if mode == "clock":
        interval -= F.make_dt_interval(days=F.datediff(end, start))
    # Intervals are stored as integer microseconds, and dividing one rounds half away from zero.
    # This is the only rounding step: hundredths of a minute are then rescaled to hundredths of a
    # second, so the cast is exact. Decimal division would be slower and round twice.
    hundredths = interval / _MICROS_PER_HUNDREDTH_MINUTE
    return (hundredths * _MICROS_PER_HUNDREDTH_SECOND).cast(MINUTES_TYPE)
