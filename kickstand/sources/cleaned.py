"""Cleaned rides as a data source for reports and SQL queries."""

from pyspark.sql import DataFrame, SparkSession

from kickstand.operators.cleaning import clean
from kickstand.rules import STANDARD, CleaningOptions
from kickstand.schema import CLEANED_TABLE
from kickstand.sources.folders import Folder
from kickstand.sources.inputs import TABLE_SCHEMAS, load, table_path


def load_cleaned(
    spark: SparkSession, data_dir: str, options: CleaningOptions = STANDARD
) -> DataFrame:
    """Return the cleaned rides without materializing them, so reports compute only what they use."""
    return clean(load(spark, data_dir, "trips"), options)


def register_views(
    spark: SparkSession, data_dir: str, options: CleaningOptions = STANDARD
) -> None:
    """Register `cleaned_data` and the tables in `data_dir` as temporary views for `spark.sql`."""
    load_cleaned(spark, data_dir, options).createOrReplaceTempView(CLEANED_TABLE)
    for table in TABLE_SCHEMAS:
        if Folder(spark, table_path(data_dir, table)).exists():
            load(spark, data_dir, table).createOrReplaceTempView(table)
