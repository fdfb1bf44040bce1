"""Tests for joining operator results back to their documents."""

import re

import pytest
from pyspark.sql import functions as F

from kickstand.llm.documents import join_document_results
from kickstand.llm.line_dedup import drop_common_lines
from kickstand.llm.simhash import drop_near_duplicates
from kickstand.llm.substring_dedup import remove_repeated_passages
from kickstand.llm.suffix_dedup import remove_repeated_bytes
from kickstand.sources.scratch import materialize
from tests.llm.corpora import row_multiset, random_text
from tests.planning import plan_of, recorded_writes

DUPLICATE_TEXT = random_text("copy", 120)


def broadcast_columns(*dfs):
    plans = "\n".join(map(plan_of, dfs))
    inputs = re.findall(r"\) BroadcastExchange\nInput(.*)", plans)
    return set(re.findall(r"(\w+)#", " ".join(inputs)))


@pytest.mark.parametrize("length, is_broadcast", [(10, True), (5000, False)])
def test_results_are_broadcast_based_on_in_memory_size(spark, length, is_broadcast):
    docs = spark.range(10**9)
    results_df = materialize(
        spark.range(1000).selectExpr("id key", f"sequence(1L, {length}) found")
    )
    assert "found" in broadcast_columns(
        docs.join(results_df, F.col("id") == F.col("key"), "left")
    )
    assert (
        "found"
        in broadcast_columns(join_document_results(docs, F.col("id"), results_df))
    ) == is_broadcast


@pytest.mark.parametrize(
    "operator, left",
    [
        (drop_common_lines, {("",): 50}),
        (drop_near_duplicates, {(DUPLICATE_TEXT,): 1}),
        (remove_repeated_bytes, {("",): 50}),
        (remove_repeated_passages, {(DUPLICATE_TEXT,): 1, ("",): 49}),
    ],
)
def test_text_and_array_columns_are_not_broadcast_above_size_limit(
    spark, monkeypatch, operator, left
):
    monkeypatch.setattr("kickstand.llm.documents.MAX_BROADCAST_BYTES", 100)
    docs = materialize(
        spark.range(50).toDF("doc_id").withColumn("text", F.lit(DUPLICATE_TEXT))
    )
    with recorded_writes() as written_dfs:
        result = operator(docs)
    assert not broadcast_columns(*written_dfs, result) & {
        "text",
        "dropped",
        "seeds",
        "tags",
        "removed",
    }
    assert row_multiset(result, "text") == left
