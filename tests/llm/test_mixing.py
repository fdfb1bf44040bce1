"""Tests for source mixing: iterative budget redistribution and deterministic sampling."""

from collections import Counter

import pytest
from pyspark.sql import functions as F

from kickstand.llm.mixing import (
    plan_mix,
    apply_mix_plan,
    weights_by_name,
    round_robin_weights,
)
from tests.llm.corpora import (
    row_multiset,
    documents,
    edge_case_documents,
    random_text,
    words,
)
from tests.planning import plan_of, recorded_writes

SOURCE_SIZES = {
    "B": 300,
    "a": 2,
    "b": 40,
    "é": 25,
    "\uffff": 60,
    "\U0001f6b2": 9,
    None: 50,
}


@pytest.fixture(scope="module")
def rows():
    sources = [source for source, count in SOURCE_SIZES.items() for _ in range(count)]
    regular_rows = [
        (n, random_text(n, n % 37), source) for n, source in enumerate(sources)
    ]
    edge_cases = [
        (*row, "B") for row in edge_case_documents() if len(row[1] or "") < 10_000
    ]
    return [*regular_rows, *edge_cases, (8000, "", "")]


def redistribute_budget(sizes, weights, budget, max_copies):
    capped = {}
    while True:
        rate = (budget - sum(capped.values())) / sum(
            w for s, w in weights.items() if s not in capped
        )
        targets = {
            source: capped.get(source, rate * weight)
            for source, weight in weights.items()
        }
        newly_capped = {
            s: max_copies * sizes[s]
            for s in targets
            if targets[s] > max_copies * sizes[s]
        }
        if not newly_capped:
            return targets
        capped |= newly_capped


def test_targets_are_redistributed_and_met_within_half_a_document(spark, rows):
    sizes = Counter()
    for _, text, source in rows:
        sizes[source] += len(words(text))
    sorted_sources = sorted(sizes, key=lambda source: (source is None, source))
    weights = {source: index % 3 + 1 for index, source in enumerate(sorted_sources)}
    targets = redistribute_budget(sizes, weights, sizes.total(), 3)
    assert targets["a"] == 3 * sizes["a"] and targets["B"] < sizes["B"]

    with recorded_writes() as written_dfs:
        mix_plan = plan_mix(documents(spark, rows), round_robin_weights(1, 2, 3))
    sampled_sizes = Counter()
    plan_rows = mix_plan.collect()
    assert len(plan_rows) == len(rows)
    for row in plan_rows:
        assert (row.size, row.source_size) == (len(words(row.text)), sizes[row.source])
        assert row.target == pytest.approx(targets[row.source]) and 0 <= row.copies <= 3
        assert (
            abs(row.copies - row.target / (row.source_size or 1)) <= 1
            and row.key == "extra"
        )
        sampled_sizes[row.source] += row.size * row.copies
    for source, target in targets.items():
        assert abs(sampled_sizes[source] - target) <= (45 if source == "B" else 18)
    assert not any(
        node in plan_of(df)
        for df in [*written_dfs, mix_plan]
        for node in ("Python", "InArrow")
    )
    assert "Exchange hash" not in plan_of(mix_plan, "simple") and "Sort" not in plan_of(
        mix_plan
    )


def test_smaller_budget_samples_a_subset_regardless_of_bucket_bits(spark, rows):
    docs = documents(spark, rows)
    weight = weights_by_name({"B": 3, None: 1})
    small_mix = row_multiset(
        apply_mix_plan(plan_mix(docs, weight, share=0.2)), "source", "doc_id", "copy"
    )
    rebucketed_df = apply_mix_plan(
        plan_mix(docs.repartition(5), weight, share=0.2, bucket_bits=3)
    )
    large_mix = row_multiset(
        apply_mix_plan(plan_mix(docs, weight, share=0.7)), "source", "doc_id", "copy"
    )
    assert (
        row_multiset(rebucketed_df, "source", "doc_id", "copy") == small_mix < large_mix
    )
    assert {source for source, _, _ in large_mix} == {"B", None}


def test_duplicate_rows_are_sampled_only_up_to_source_target(spark):
    rows = [(None, "a b", None)] * 100 + [(1, "a b", "x")] * 10 + [(2, "c " * 20, "y")]
    docs = documents(spark, rows).repartition(4).withColumn("tied", F.lit("extra"))
    mix_plan = plan_mix(docs, weights_by_name({None: 15, "x": 5, "y": 4}))
    assert row_multiset(mix_plan, "source", "copies", "tied") == {
        (None, 0, "extra"): 25,
        (None, 1, "extra"): 75,
        ("x", 2, "extra"): 5,
        ("x", 3, "extra"): 5,
        ("y", 2, "extra"): 1,
    }


def test_oversized_budget_assigns_max_copies_to_every_document(spark):
    docs = documents(spark, [(*row, None) for row in edge_case_documents()])
    mix_plan = plan_mix(
        docs, F.sqrt("source_size"), share=9, max_copies=2, size=F.length("text")
    )
    assert set(row_multiset(mix_plan, "copies")) == {(2,)}
