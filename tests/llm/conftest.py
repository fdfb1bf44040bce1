"""Spark configuration for the corpus operator tests."""

import pytest

from kickstand.session import temporary_settings


@pytest.fixture(autouse=True, scope="package")
def few_partitions(spark):
    """Use enough partitions to exercise cross-partition behaviour without many tiny tasks."""
    settings = {
        "spark.sql.shuffle.partitions": "3",
        "spark.sql.leafNodeDefaultParallelism": "2",
    }
    with temporary_settings(spark, settings):
        yield
