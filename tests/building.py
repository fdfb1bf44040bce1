"""Builders for small test inputs. All rides and stations here are synthetic."""

from datetime import datetime, timedelta

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from kickstand.schema import TRIP_COLUMNS
from kickstand.sources.inputs import TABLE_SCHEMAS

HEADER = ",".join(TRIP_COLUMNS)


def at(timestamp: str) -> datetime:
    return datetime.fromisoformat(timestamp)


def ride(ride_id="R1", start="2023-01-03 10:00", minutes=12.5, **changes) -> dict:
    """Build a ride whose defaults pass cleaning, with column overrides from `changes`."""
    defaults = {
        "ride_id": ride_id,
        "rideable_type": "classic_bike",
        "started_at": at(start),
        "ended_at": at(start) + timedelta(minutes=minutes),
        "start_station_name": "Oak St",
        "start_station_id": "S1",
        "end_station_name": "Elm St",
        "end_station_id": "S2",
        "start_lat": 41.5,
        "start_lng": -87.5,
        "end_lat": 41.51,
        "end_lng": -87.51,
        "member_casual": "member",
    }
    return defaults | changes


def feed_record(record_id: int, received_at: str, *args, **changes) -> dict:
    """Build a feed record with `ride(...)` as its payload."""
    return {
        "record_id": record_id,
        "received_at": at(received_at),
        **ride(*args, **changes),
    }


def station(station_id: str, name: str, lat=41.5, lng=-87.5, district="Mill") -> dict:
    """Build a row of the stations table."""
    return dict(
        zip(TABLE_SCHEMAS["stations"].names, (station_id, name, lat, lng, district))
    )


def csv_line(**overrides) -> str:
    """Format the default ride as a CSV line, optionally overriding fields with raw text."""
    return ",".join(str(value) for value in ride(**overrides).values())


def make_arrow_table(table: str, rows: list[dict]) -> pa.Table:
    return pa.Table.from_pylist(rows, to_arrow_schema(TABLE_SCHEMAS[table]))


def make_input_df(spark: SparkSession, table: str, rows: list[dict]) -> DataFrame:
    return spark.createDataFrame(make_arrow_table(table, rows), TABLE_SCHEMAS[table])


def make_trips_df(spark: SparkSession, *rides: dict) -> DataFrame:
    return make_input_df(spark, "trips", list(rides))


def make_df(spark: SparkSession, ddl: str, rows: list[tuple]) -> DataFrame:
    schema = StructType.fromDDL(ddl)
    records = [dict(zip(schema.names, row)) for row in rows]
    return spark.createDataFrame(
        pa.Table.from_pylist(records, to_arrow_schema(schema)), schema
    )


def values(df: DataFrame, *columns: str) -> list:
    """Collect the given columns as a sorted list of tuples, or of scalars for a single column."""
    selected_df = df.select(*columns) if columns else df
    rows = [tuple(row) for row in selected_df.collect()]
    rows.sort(key=lambda row: [(value is not None, value) for value in row])
    return [row[0] for row in rows] if len(selected_df.columns) == 1 else rows
