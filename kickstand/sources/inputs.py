"""Readers for the input tables. Each validates the schema before any processing starts."""

from pyspark.sql import DataFrame, SparkSession

from kickstand.schema import (
    FEED_SCHEMA,
    LINE_SCHEMA,
    NAME_RULE_SCHEMA,
    STATION_SCHEMA,
    TRIP_SCHEMA,
    check_schema,
)

# The tables in a data folder. Each is a Parquet file or folder named <name>.parquet.
TABLE_SCHEMAS = {
    "trips": TRIP_SCHEMA,
    "trip_feed": FEED_SCHEMA,
    "trip_file_lines": LINE_SCHEMA,
    "stations": STATION_SCHEMA,
    "name_rules": NAME_RULE_SCHEMA,
}


def read_trips(spark: SparkSession, source: str, format: str = "parquet") -> DataFrame:
    """Read a raw trip table, including any columns beyond the declared schema.

    `source` is a path in a self-describing format such as Parquet or ORC, or a catalog table
    name when `format="table"`. Use `sources.exports` for CSV exports.
    """
    trips = (
        spark.table(source)
        if format == "table"
        else spark.read.format(format).load(source)
    )
    return check_schema(trips, TRIP_SCHEMA, source)


def table_path(data_dir: str, table: str) -> str:
    """Return the path of the named table in a data folder."""
    return f"{data_dir}/{table}.parquet"


def read_table(spark: SparkSession, path: str, table: str) -> DataFrame:
    """Read the columns declared for `table` from a Parquet file or folder."""
    schema = TABLE_SCHEMAS[table]
    return check_schema(spark.read.parquet(path), schema, path).select(*schema.names)


def load(spark: SparkSession, data_dir: str, table: str) -> DataFrame:
    """Read the declared columns of the named table from a data folder."""
    return read_table(spark, table_path(data_dir, table), table)


def load_trips_with_extra_columns(spark: SparkSession, data_dir: str) -> DataFrame:
    """Read a data folder's raw rides with any extra columns, for jobs that pass them through."""
    return read_trips(spark, table_path(data_dir, "trips"))
