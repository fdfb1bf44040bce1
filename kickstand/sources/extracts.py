"""CSV extracts for downstream tools, in a dialect that round-trips every value.

The files are UTF-8 with a header line and RFC 4180 quoting. Nulls are written as empty fields and
empty strings as `""`. Whitespace is not trimmed, and line breaks are preserved in quoted fields.
"""

from uuid import uuid4

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.types import StructType

from kickstand.sources.tables import NumberedFolders

_CSV_OPTIONS = {
    "header": True,
    "encoding": "UTF-8",
    "escape": '"',
    "lineSep": "\n",
    "ignoreLeadingWhiteSpace": False,
    "ignoreTrailingWhiteSpace": False,
}


def write_extract(df: DataFrame, path: str) -> str:
    """Write `df` as a new extract version under `path` and return its folder path.

    The previous extract stays current until the new one is complete.
    """
    with NumberedFolders(df.sparkSession, path, "version").publish_next() as staging:
        df.write.mode("append").options(**_CSV_OPTIONS).csv(staging.path)
    return get_current_extract_path(df.sparkSession, path)


def get_current_extract_path(spark: SparkSession, path: str) -> str:
    """Return the folder path of the latest extract version under `path`."""
    return NumberedFolders(spark, path, "version").latest().path


def read_extract(spark: SparkSession, path: str, schema: StructType) -> DataFrame:
    """Read the current extract with the given schema."""
    reader = spark.read.schema(schema).options(
        **_CSV_OPTIONS,
        multiLine=True,
        # Empty fields map to this sentinel, which then maps to null. The default, an empty
        # string, would turn `""` into null too, so use a value that appears in no file.
        nullValue=uuid4().hex,
        # The default is the NUL character, which would then be dropped next to a quote.
        charToEscapeQuoteEscaping='"',
    )
    return reader.csv(get_current_extract_path(spark, path))
