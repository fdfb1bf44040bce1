"""Shared fixtures for the Spark session and test data directories."""

import os
from pathlib import Path

import pyarrow as pa
import pyarrow.parquet as pq
import pytest

from kickstand.session import build_session
from kickstand.sources.inputs import TABLE_SCHEMAS, table_path
from tests.building import make_arrow_table
from tests.odd_rows import make_edge_case_tables

pytest.register_assert_rewrite("tests.comparing")


@pytest.fixture(scope="session")
def spark(tmp_path_factory):
    """A Spark session in a time zone with DST. Results must not depend on the time zone."""
    settings = {
        "spark.sql.shuffle.partitions": "8",
        "spark.sql.session.timeZone": "America/Chicago",
        "spark.sql.warehouse.dir": str(tmp_path_factory.mktemp("warehouse")),
        "spark.checkpoint.dir": str(tmp_path_factory.mktemp("shared")),
        "spark.ui.showConsoleProgress": "false",
        "spark.driver.memory": "4g",
    }
    # Retry failed tasks, as a cluster would.
    session = build_session("local[*,2]", settings)
    session.sparkContext.setLogLevel("ERROR")
    yield session
    session.stop()


@pytest.fixture(scope="session")
def data_root() -> Path:
    if "TEST_DATA_DIR" not in os.environ:
        pytest.fail(
            "set TEST_DATA_DIR to the folder that holds sf0.001, sf0.01 and sf0.1",
            False,
        )
    return Path(os.environ["TEST_DATA_DIR"])


@pytest.fixture(scope="session")
def odd_dir(data_root, tmp_path_factory) -> str:
    """A directory of the smallest sample tables, with edge-case rows appended to each."""
    data_dir = str(tmp_path_factory.mktemp("odd"))
    for table, rows in make_edge_case_tables().items():
        edge_cases = make_arrow_table(table, rows)
        sample = pq.read_table(table_path(data_root / "sf0.001", table)).cast(
            edge_cases.schema
        )
        pq.write_table(
            pa.concat_tables([sample, edge_cases]), table_path(data_dir, table)
        )
    return data_dir


@pytest.fixture(scope="session")
def empty_dir(tmp_path_factory) -> str:
    """A directory in which every input table is empty."""
    data_dir = str(tmp_path_factory.mktemp("empty"))
    for table in TABLE_SCHEMAS:
        pq.write_table(make_arrow_table(table, []), table_path(data_dir, table))
    return data_dir
