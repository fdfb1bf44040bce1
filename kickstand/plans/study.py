"""End-to-end study pipeline: load the exports, audit, clean, write and rank."""

import logging
from collections.abc import Callable
from functools import cache

from pyspark.sql import DataFrame, SparkSession

from kickstand.operators.cleaning import clean
from kickstand.plans.audit import NULL_COUNTERS, audit
from kickstand.plans.loading import load_exports
from kickstand.plans.rankings import rank_start_and_end_stations
from kickstand.rules import STANDARD, CleaningOptions
from kickstand.schema import (
    CLEANED_TABLE,
    LINE_SCHEMA,
    TRIP_COLUMNS,
    TRIP_SCHEMA,
    check_schema,
)
from kickstand.sources.folders import Folder
from kickstand.sources.inputs import load
from kickstand.sources.scratch import materialize, scratch_path
from kickstand.sources.tables import create_table

logger = logging.getLogger(__name__)


def run_study_pipeline(
    trips: DataFrame,
    lines: DataFrame,
    output_dir: str,
    options: CleaningOptions = STANDARD,
) -> DataFrame:
    """Run the study on the union of raw `trips` and parsed export `lines`; return the ranking.

    Writes `exports`, `audit`, `null_counts`, `cleaned_data` and `ranking` under `output_dir`.
    Each output is published atomically, so rerunning the job resumes an interrupted run.
    """
    check_schema(trips, TRIP_SCHEMA, "trips")
    check_schema(lines, LINE_SCHEMA, "export lines")
    output_root = Folder(trips.sparkSession, output_dir)

    def get_or_create_table(name: str, compute: Callable[[], DataFrame]) -> DataFrame:
        if (output_root / name).exists():
            logger.info("keeping %s from an earlier run", name)
            return trips.sparkSession.read.parquet((output_root / name).path)
        return create_table(compute(), (output_root / name).path)

    exported_trips = load_exports(lines, (output_root / "exports").path)
    raw_trips = trips.select(*TRIP_COLUMNS).union(exported_trips.select(*TRIP_COLUMNS))
    get_audit_counts = cache(
        lambda: materialize(audit(raw_trips, options, count_nulls=True))
    )
    get_or_create_table("audit", lambda: get_audit_counts().drop(*NULL_COUNTERS))
    get_or_create_table(
        "null_counts", lambda: get_audit_counts().select(*NULL_COUNTERS)
    )
    cleaned_trips = get_or_create_table(
        CLEANED_TABLE, lambda: clean(raw_trips, options)
    )
    return get_or_create_table(
        "ranking", lambda: rank_start_and_end_stations(cleaned_trips)
    )


def run_study(spark: SparkSession, data_dir: str) -> DataFrame:
    """Run the study on both years of rides and return the top ten start and end stations."""
    trips = load(spark, data_dir, "trips")
    lines = load(spark, data_dir, "trip_file_lines")
    return run_study_pipeline(trips, lines, scratch_path(spark, "study"))
