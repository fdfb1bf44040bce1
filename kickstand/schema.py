"""Input table schemas and column names shared across jobs."""

from collections.abc import Collection
from dataclasses import dataclass

from pyspark.sql import DataFrame
from pyspark.sql.types import (
    DoubleType,
    IntegerType,
    LongType,
    StringType,
    StructField,
    StructType,
    TimestampNTZType,
)

TRIP_SCHEMA = StructType(
    [
        StructField("ride_id", StringType()),
        StructField("rideable_type", StringType()),
        StructField("started_at", TimestampNTZType()),
        StructField("ended_at", TimestampNTZType()),
        StructField("start_station_name", StringType()),
        StructField("start_station_id", StringType()),
        StructField("end_station_name", StringType()),
        StructField("end_station_id", StringType()),
        StructField("start_lat", DoubleType()),
        StructField("start_lng", DoubleType()),
        StructField("end_lat", DoubleType()),
        StructField("end_lng", DoubleType()),
        StructField("member_casual", StringType()),
    ]
)
TRIP_COLUMNS = tuple(TRIP_SCHEMA.names)

FEED_SCHEMA = StructType(
    [
        StructField("record_id", LongType()),
        StructField("received_at", TimestampNTZType()),
        *TRIP_SCHEMA,
    ]
)

ARRIVAL_ORDER = ("received_at", "record_id")

LINE_SCHEMA = StructType(
    [
        StructField("file_name", StringType()),
        StructField("line_no", LongType()),
        StructField("line_text", StringType()),
    ]
)

STATION_SCHEMA = StructType(
    [
        StructField("station_id", StringType()),
        StructField("station_name", StringType()),
        StructField("lat", DoubleType()),
        StructField("lng", DoubleType()),
        StructField("district", StringType()),
    ]
)

NAME_RULE_SCHEMA = StructType(
    [
        StructField("rule_id", LongType()),
        StructField("pass_no", IntegerType()),
        StructField("anchor", StringType()),
        StructField("affix", StringType()),
    ]
)


@dataclass(frozen=True)
class RideEnd:
    """Names of the raw columns that describe one end of a ride."""

    side: str
    time: str
    name: str
    id: str
    lat: str
    lng: str

    @property
    def point(self) -> tuple[str, str]:
        """The latitude and longitude column names."""
        return (self.lat, self.lng)


START = RideEnd(
    "start",
    "started_at",
    "start_station_name",
    "start_station_id",
    "start_lat",
    "start_lng",
)
END = RideEnd(
    "end", "ended_at", "end_station_name", "end_station_id", "end_lat", "end_lng"
)
ENDS = (START, END)

NAME_COLUMNS = (START.name, END.name)
STATION_COLUMNS = (START.name, START.id, END.name, END.id)
COORDINATE_COLUMNS = (*START.point, *END.point)
TIME_COLUMNS = (START.time, END.time)

# The cleaned table and the columns that most analyses use.
CLEANED_TABLE = "cleaned_data"
ORIGIN = "start_station_name_3"
DESTINATION = "end_station_name_3"
ROUTE = (ORIGIN, DESTINATION)
MINUTES = "trip_duration_minutes"

MINUTES_TYPE = "decimal(15,2)"
TOTAL_MINUTES_TYPE = "decimal(25,2)"


class SchemaError(ValueError):
    """Raised when a column is missing, has the wrong type, or uses a reserved name."""


def check_reserved_columns(
    df: DataFrame, reserved: Collection[str], operation: str
) -> None:
    """Raise `SchemaError` if `df` has a column name reserved by `operation` (case-insensitive)."""
    conflicts = [name for name in df.columns if name.lower() in reserved]
    if conflicts:
        raise SchemaError(
            f"{operation} would overwrite the input columns {', '.join(conflicts)}"
        )


def check_schema(df: DataFrame, expected: StructType, source: str) -> DataFrame:
    """Validate `df` against the expected schema and return it. Extra columns are allowed."""
    actual_types = {field.name: field.dataType for field in df.schema}
    errors = []
    for field in expected:
        if field.name not in actual_types:
            errors.append(f"{field.name} is missing")
        elif actual_types[field.name] != field.dataType:
            actual_type = actual_types[field.name].simpleString()
            expected_type = field.dataType.simpleString()
            errors.append(f"{field.name} is {actual_type}, expected {expected_type}")
    if errors:
        raise SchemaError(f"{source}: {'; '.join(errors)}")
    return df
