"""Helpers for inspecting the physical plans that a job executes."""

from contextlib import contextmanager, redirect_stdout
from io import StringIO

import pytest
from pyspark.sql import DataFrame, DataFrameWriter

from kickstand.session import temporary_settings


def plan_of(rows: DataFrame, mode: str = "formatted") -> str:
    with redirect_stdout(StringIO()) as output:
        rows.explain(mode=mode)
    return output.getvalue()


def get_executed_plan(rows: DataFrame) -> str:
    """Execute the query and return its final plan after adaptive query execution (AQE)."""
    rows.toArrow()
    return plan_of(rows, "simple")


def count_shuffled_rows(rows: DataFrame) -> int:
    """Execute the query with AQE disabled and return the total shuffle records written."""

    def sum_shuffle_records(node) -> int:
        metric = node.metrics().get("shuffleRecordsWritten")
        children = node.children()
        child_total = sum(
            sum_shuffle_records(children.apply(i)) for i in range(children.size())
        )
        return child_total + (metric.get().value() if metric.isDefined() else 0)

    with temporary_settings(rows.sparkSession, {"spark.sql.adaptive.enabled": "false"}):
        rows.toArrow()
        return sum_shuffle_records(rows._jdf.queryExecution().executedPlan())


@contextmanager
def recorded_writes():
    """Record every DataFrame that is written as Parquet inside the block."""
    written_dfs = []
    original_parquet = DataFrameWriter.parquet

    def record_and_write(writer: DataFrameWriter, path: str) -> None:
        written_dfs.append(writer._df)
        original_parquet(writer, path)

    with pytest.MonkeyPatch.context() as patch:
        patch.setattr(DataFrameWriter, "parquet", record_and_write)
        yield written_dfs


@contextmanager
def recorded_counts(spark):
    """Record every DataFrame on which `count()` is called inside the block."""
    counted_dfs, df_class = [], type(spark.range(0))
    original_count = df_class.count

    def record_and_count(rows: DataFrame) -> int:
        counted_dfs.append(rows)
        return original_count(rows)

    with pytest.MonkeyPatch.context() as patch:
        patch.setattr(df_class, "count", record_and_count)
        yield counted_dfs
