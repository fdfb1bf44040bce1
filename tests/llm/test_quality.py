"""Tests for the quality classifier on held-out documents. All texts are synthetic."""

import numpy as np
import pytest
from pyspark.sql import functions as F

from kickstand.llm.quality import (
    QUALITY_THRESHOLD,
    QualityModel,
    classify_quality,
    drop_low_quality,
    fit_preference_ranker,
)
from tests.building import make_df
from tests.llm.corpora import row_multiset, documents, edge_case_documents, random_text

LABEL_SCHEMA = "doc_id long, quality int"


def text(doc_id):
    clean = random_text(doc_id, 40 + doc_id % 150)
    corrupted = [
        clean.upper().replace(" ", "!! "),
        "buy " * (20 + doc_id),
        clean.replace(" ", " | "),
    ]
    return clean if doc_id % 4 else corrupted[doc_id % 3]


@pytest.fixture(scope="module")
def docs(spark):
    return documents(spark, edge_case_documents() + [(n, text(n)) for n in range(400)])


@pytest.fixture(scope="module")
def labels(spark):
    correct = [(n, int(n % 4 > 0)) for n in range(3, 200)]
    return make_df(
        spark,
        LABEL_SCHEMA,
        [*correct, *correct[:9], (0, 1), (1, 0), (1, 1), (2, None), (None, 0)],
    )


def test_classifies_unlabelled_documents_despite_label_noise(docs, labels):
    model, scored_df = classify_quality(docs, labels, max_examples=40)
    rows = scored_df.collect()
    assert len(rows) == docs.count()
    assert all(
        0 <= row.score <= 1 and row.predicted == (row.score >= QUALITY_THRESHOLD)
        for row in rows
    )
    predictions = {row.doc_id: row.predicted for row in rows}
    assert [predictions[n] for n in range(200, 400)] == [
        int(n % 4 > 0) for n in range(200, 400)
    ]
    assert model.reject_share == pytest.approx(
        np.mean([not row.predicted for row in rows])
    )
    filtered_df = docs.filter(QualityModel.from_json(model.to_json()).passes())
    assert row_multiset(filtered_df, "doc_id") == row_multiset(
        scored_df.filter("predicted = 1"), "doc_id"
    )


def test_reject_share_sets_fraction_of_documents_dropped(docs, labels):
    filtered_df = drop_low_quality(docs, labels, reject_share=0.6)
    assert filtered_df.columns == docs.columns
    assert 0.4 <= filtered_df.count() / docs.count() < 0.45


def test_ranker_learns_from_pairwise_preferences_without_labels(spark, docs):
    preferences = [(text(n + 1), text(n)) for n in range(0, 200, 4)] + [(None, None)]
    ranker = fit_preference_ranker(
        make_df(spark, "better string, worse string", preferences)
    )
    _, scored_df = classify_quality(
        docs, make_df(spark, LABEL_SCHEMA, []), 0.25, ranker
    )
    scores = dict(
        row[:2] for row in scored_df.filter(F.col("doc_id").between(200, 399)).collect()
    )
    assert max(scores[n] for n in scores if not n % 4) < min(
        scores[n] for n in scores if n % 4
    )


def test_all_documents_pass_without_negative_examples(spark, docs):
    _, scored_df = classify_quality(
        docs, make_df(spark, LABEL_SCHEMA, [(1, 1), (123_456, 0)])
    )
    assert set(row_multiset(scored_df, "predicted")) == {(1,)}
