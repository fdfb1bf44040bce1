"""Streaming file sources. Input files must appear atomically, for example through a rename."""

from pyspark.sql import DataFrame, SparkSession

from kickstand.sources.exports import read_text_lines
from kickstand.sources.folders import Folder
from kickstand.sources.inputs import TABLE_SCHEMAS, read_table, table_path


def read_table_stream(
    spark: SparkSession, path: str, table: str, files_per_batch: int | None = None
) -> DataFrame:
    """Stream a Parquet folder or a single Parquet file with the table's declared schema."""
    if Folder(spark, path).is_file():
        # The file source accepts a single file only if its path is a glob pattern.
        path = f"{path[:-1]}[{path[-1]}]"
    reader = spark.readStream.schema(TABLE_SCHEMAS[table]).options(
        **_stream_reader_options(files_per_batch)
    )
    return reader.parquet(path)


def read_export_stream(
    spark: SparkSession, folder: str, files_per_batch: int | None = None
) -> DataFrame:
    """Stream the `file_name` and `line_text` of the CSV files in a landing folder."""
    reader = spark.readStream.options(**_stream_reader_options(files_per_batch))
    return read_text_lines(reader, folder).select("file_name", "line_text")


def load_stream(spark: SparkSession, data_dir: str, table: str) -> DataFrame:
    """Stream the named table from a data folder, after validating the schema of existing files."""
    path = table_path(data_dir, table)
    read_table(spark, path, table)
    return read_table_stream(spark, path, table)


def _stream_reader_options(files_per_batch: int | None) -> dict[str, object]:
    # By default the source skips files that are a week older than the newest it has seen.
    options = {"maxFileAge": "36500d"}
    return (
        {**options, "maxFilesPerTrigger": files_per_batch}
        if files_per_batch
        else options
    )
