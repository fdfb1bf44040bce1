"""Tests that every query with an exact result matches its reference SQL."""

import re

import pytest

from kickstand.catalog import named_queries, queries_with_sql
from tests.comparing import assert_same_table, run_reference_sql
from tests.planning import plan_of, recorded_writes


def run_and_check_plan(spark, data_dir, name):
    """Run a query and assert its plans have no Cartesian product, nested loop join or Python UDF."""
    with recorded_writes() as writes:
        result = named_queries()[name](spark, data_dir)
    for df in (*writes, result):
        assert not re.search(
            "Cartesian|NestedLoop|Python|InPandas", plan_of(df, "simple")
        )
    return result


@pytest.mark.parametrize("name", queries_with_sql())
def test_query_matches_sql_on_edge_cases(spark, odd_dir, name):
    expected = run_reference_sql(odd_dir, name)
    assert expected.num_rows > 0
    assert_same_table(run_and_check_plan(spark, odd_dir, name), expected)


@pytest.mark.parametrize("name", sorted(named_queries().keys() - queries_with_sql()))
def test_query_without_reference_sql_handles_edge_cases(spark, odd_dir, name):
    assert run_and_check_plan(spark, odd_dir, name).toArrow().num_rows > 0


@pytest.mark.parametrize("name", named_queries())
def test_query_handles_empty_tables(spark, empty_dir, name):
    result = named_queries()[name](spark, empty_dir)
    if name in queries_with_sql():
        assert_same_table(result, run_reference_sql(empty_dir, name))
    elif name == "approx_column_cardinality":
        assert [(row[0], *row[2:]) for row in result.collect()] == [("all", 0, 0)] * 5
    else:
        assert result.collect() == []
