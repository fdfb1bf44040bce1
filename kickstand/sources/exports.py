"""Line reader and strict parser for the monthly CSV exports.

Spark's CSV reader tolerates unescaped quotes, skips blank lines and exposes no line numbers, so
it cannot account for every line. Lines are instead read as text and parsed with column expressions.
"""

from functools import cache

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.readwriter import DataFrameReader
from pyspark.sql.streaming import DataStreamReader

from kickstand.functions.conditions import any_of, case_when
from kickstand.functions.names import strip_first_match
from kickstand.operators.reshape import compute_once
from kickstand.rules import NameRule
from kickstand.schema import COORDINATE_COLUMNS, TIME_COLUMNS, TRIP_COLUMNS
from kickstand.sources.scratch import materialize

# Line statuses in order of precedence; a line is assigned the first that matches.
LINE_STATUSES = ("blank", "bad_shape", "header", "bad_time", "bad_number", "good")

# A field is either fully quoted with inner quotes doubled, or contains no quotes. Possessive
# quantifiers keep matching in linear time and constant stack space, regardless of field length.
_QUOTED_PATTERN = r'(?:[^"]++|"")*+'
_UNQUOTED_PATTERN = r'[^",]*+'
_FIELD_PATTERN = f'(?:"{_QUOTED_PATTERN}"|{_UNQUOTED_PATTERN})'
_FIELD_CONTENT_PATTERN = f'"?+((?<="){_QUOTED_PATTERN}|{_UNQUOTED_PATTERN})"?+,'
_RECORD_PATTERN = (
    rf"\A{_FIELD_PATTERN}(?:,{_FIELD_PATTERN}){{{len(TRIP_COLUMNS) - 1}}}\z"
)
_TIMESTAMP_PATTERN = r"\A(?!0000)\d{4}-\d\d-\d\d \d\d:\d\d:\d\d(?:\.\d{1,6})?\z"
_NUMBER_PATTERN = r"\A-?\d++(?:\.\d++)?\z"
_COLUMN_FORMATS = {
    **dict.fromkeys(TIME_COLUMNS, (_TIMESTAMP_PATTERN, "timestamp_ntz")),
    **dict.fromkeys(COORDINATE_COLUMNS, (_NUMBER_PATTERN, "double")),
}


def read_text_lines(
    reader: DataFrameReader | DataStreamReader, folder: str
) -> DataFrame:
    """Read a folder's CSV files as `file_name` and `line_text` rows, in batch or streaming mode.

    The files may be compressed with gzip or bzip2; a gzip file is read by a single task.
    `split_start` is the offset of the input split that the line was read from.
    """
    lines = reader.options(lineSep="\n", pathGlobFilter="*.{csv,csv.gz,csv.bz2}").text(
        folder
    )
    # Spark percent-encodes the file name but leaves plus signs unescaped.
    file_name = F.url_decode(
        F.replace(F.col("_metadata.file_name"), F.lit("+"), F.lit("%2B"))
    )
    return lines.select(
        file_name.alias("file_name"),
        F.col("value").alias("line_text"),
        F.col("_metadata.file_block_start").alias("split_start"),
    )


def read_export_folder(spark: SparkSession, folder: str) -> DataFrame:
    """Return the `file_name`, `line_no` and `line_text` of every line in a folder of CSV files.

    Large files are read in parallel. Each task numbers the lines of its own split, and offsets
    come from the per-split line counts, so no file has to pass through a single task.
    """
    lines = read_text_lines(spark.read, folder).withColumn(
        "counter", F.monotonically_increasing_id()
    )
    lines = materialize(lines)
    split_keys = ["file_name", "split_start"]
    cumulative_lines = F.sum("lines").over(
        Window.partitionBy("file_name").orderBy("split_start")
    )
    offsets = (
        lines.groupBy(*split_keys)
        .agg(F.count("*").alias("lines"), F.max("counter").alias("last_counter"))
        .select(*split_keys, (cumulative_lines - F.col("last_counter")).alias("offset"))
    )
    line_no = (F.col("counter") + F.col("offset")).alias("line_no")
    return lines.join(materialize(offsets), split_keys).select(
        "file_name", line_no, "line_text"
    )


def parse_lines(lines: DataFrame) -> DataFrame:
    """Add each line's `status` and its 13 typed trip columns, which are valid for `good` lines."""
    fields, string_exprs, cast_exprs, status = _build_parse_expressions()
    typed_columns = (
        F.col(f"_{name}").alias(name) if name in _COLUMN_FORMATS else name
        for name in TRIP_COLUMNS
    )
    return (
        lines.withColumn(
            "_line", strip_first_match(F.col("line_text"), [NameRule("suffix", "\r")])
        )
        .transform(compute_once, _fields=fields)
        .withColumns(string_exprs)
        .transform(compute_once, **cast_exprs)
        .transform(compute_once, status=status)
        .select(*lines.columns, "status", *typed_columns)
    )


def select_valid_rides(parsed: DataFrame) -> DataFrame:
    """Return the valid rides from `parse_lines` output, with their source location columns."""
    return parsed.filter(F.col("status") == "good").drop("line_text", "status")


def select_bad_lines(parsed: DataFrame) -> DataFrame:
    """Return the `parse_lines` rows that are neither rides nor headers, with a reject `reason`."""
    rejected = parsed.filter(~F.col("status").isin("good", "header"))
    return rejected.drop(*TRIP_COLUMNS).withColumnRenamed("status", "reason")


@cache
def _build_parse_expressions() -> (
    tuple[Column, dict[str, Column], dict[str, Column], Column]
):
    """Build expressions that parse `_line` into `_fields`, strings, typed values and a status."""
    line = F.col("_line")
    unquoted = F.regexp_extract_all(
        F.concat(line, F.lit(",")), F.lit(_FIELD_CONTENT_PATTERN)
    )
    fields = F.when(~line.contains('"'), F.split(line, ",")).when(
        line.rlike(_RECORD_PATTERN), unquoted
    )

    string_exprs = {}
    for index, name in enumerate(TRIP_COLUMNS):
        field = F.get("_fields", index)
        string_exprs[name] = F.when(
            field != "", F.replace(field, F.lit('""'), F.lit('"'))
        )
    cast_exprs = {
        f"_{name}": F.when(F.col(name).rlike(pattern), F.col(name).try_cast(data_type))
        for name, (pattern, data_type) in _COLUMN_FORMATS.items()
    }

    def has_parse_error(columns: tuple[str, ...]) -> Column:
        return any_of(F.isnotnull(name) & F.isnull(f"_{name}") for name in columns)

    cases = [
        (line == "", "blank"),
        (~F.array_size("_fields").eqNullSafe(len(TRIP_COLUMNS)), "bad_shape"),
        (F.col("_fields") == F.lit(list(TRIP_COLUMNS)), "header"),
        (has_parse_error(TIME_COLUMNS), "bad_time"),
        (has_parse_error(COORDINATE_COLUMNS), "bad_number"),
    ]
    return fields, string_exprs, cast_exprs, case_when(cases, otherwise="good")
