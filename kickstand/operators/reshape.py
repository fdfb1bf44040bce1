"""Reshaping operators that generate rows without a join."""

from collections.abc import Callable, Sequence

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from kickstand.schema import ENDS, RideEnd


def stack(*records: dict[str, Column]) -> Column:
    """Build a generator that explodes each row into one row per record. Field names must match."""
    structs = (
        F.struct(*(v.alias(name) for name, v in record.items())) for record in records
    )
    return F.inline(F.array(*structs))


def compute_once(rows: DataFrame, **columns: Column) -> DataFrame:
    """Add expensive columns so that downstream filters and joins do not re-evaluate them.

    With `withColumns`, the optimizer would inline the expressions into each of those operators.
    A generator evaluates them once, and codegen puts the downstream operators in a separate
    method, which keeps long stages within the JVM's method size limit for compilation.
    """
    return rows.select("*", stack(columns))


def constant_rows(
    spark: SparkSession, columns: Sequence[str], rows: Sequence[tuple]
) -> DataFrame:
    """Create a small DataFrame of literals, such as the rows a report must always include."""
    records = (dict(zip(columns, map(F.lit, row))) for row in rows)
    return spark.range(0, 1, numPartitions=1).select(stack(*records))


_END_FIELDS: dict[str, Callable[[RideEnd], Column]] = {
    "side": lambda end: F.lit(end.side),
    "event_time": lambda end: F.col(end.time),
    "station_id": lambda end: F.col(end.id),
    "raw_name": lambda end: F.col(end.name),
    "station_name": lambda end: F.col(f"{end.name}_3"),
    "lat": lambda end: F.col(end.lat),
    "lng": lambda end: F.col(end.lng),
}


def ride_ends(rides: DataFrame, *columns: str) -> DataFrame:
    """Unpivot each ride into a start row and an end row, scanning only the required columns once.

    The endpoint columns are `side`, `event_time`, `station_id`, `raw_name`, `lat`, `lng` and, for
    cleaned rides, `station_name`. Any other `columns` are passed through from the ride.
    """
    endpoint_cols = [name for name in columns if name in _END_FIELDS]
    ride_cols = [name for name in columns if name not in _END_FIELDS]
    endpoints = stack(
        *({name: _END_FIELDS[name](end) for name in endpoint_cols} for end in ENDS)
    )
    return rides.select(*ride_cols, endpoints).select(*columns)


def count_station_names(rides: DataFrame, columns: Sequence[str]) -> DataFrame:
    """Count the occurrences of each non-null `station_name` across `columns`, as `uses`."""
    names = rides.select(F.explode(F.array(*columns)).alias("station_name")).dropna()
    return names.groupBy("station_name").agg(F.count("*").alias("uses"))


def explode_trailing_days(
    daily_df: DataFrame, date_col: str, max_offset: int
) -> DataFrame:
    """Explode each row over its own date and the next `max_offset` days, adding `days_ago`.

    Grouping the result by `date_col` gives trailing calendar windows without sorting the series.
    """
    days_ago = F.explode(F.sequence(F.lit(0), F.lit(max_offset)))
    return daily_df.withColumn("days_ago", days_ago).withColumn(
        date_col, F.date_add(date_col, "days_ago")
    )
