"""Tests for line deduplication against a pure-Python reference implementation."""

from collections import Counter

import pytest

from kickstand.llm.line_dedup import drop_common_lines
from tests.llm.corpora import ascii_lower, row_multiset, documents, edge_case_documents


def brute_force_line_dedup(rows, min_documents, min_length):
    def normalize(line):
        return ascii_lower(line.strip(" \t\n\v\f\r"))

    doc_counts = Counter(
        key for _, text in rows for key in {*map(normalize, (text or "").split("\n"))}
    )
    common_lines = {
        key
        for key, n in doc_counts.items()
        if n >= min_documents and len(key) >= min_length
    }
    for doc_id, text in rows:
        lines = (text or "").split("\n")
        kept_lines = [line for line in lines if normalize(line) not in common_lines]
        yield doc_id, text and "\n".join(kept_lines), len(lines), len(lines) - len(
            kept_lines
        )


@pytest.mark.parametrize("min_documents, min_length", [(10, 1), (2, 4)])
def test_drops_only_lines_meeting_document_frequency_threshold(
    spark, min_documents, min_length
):
    rows = edge_case_documents()
    rows += [(n, f"own {n}\n\n{' ' * n}Sign UP \r\nÄb Ä\nab\n") for n in range(5)]
    rows += [(n, f"\tsign up\nown {n}\n \näb ä\nAB\nÖl X") for n in range(5, 10)]
    rows += [(n, "only nine\nonly nine\nÖL x") for n in range(10, 19)]
    rows += [(19, "sign up"), (20, "sign up\u00a0"), (21, "sign up\nstays\n" * 30_000)]
    cleaned_df = drop_common_lines(documents(spark, rows), min_documents, min_length)
    actual = row_multiset(
        cleaned_df.selectExpr("doc_id", "text", "n_lines", "size(dropped)"), "*"
    )
    assert actual == Counter(brute_force_line_dedup(rows, min_documents, min_length))


def test_reports_dropped_positions_and_preserves_other_columns(spark):
    docs = documents(spark, [(1, "a\nMenu\nb\nmenu"), (2, "MENU")])
    rows = drop_common_lines(docs, min_documents=2).orderBy("doc_id").collect()
    assert [(row.text, row.dropped) for row in rows] == [("a\nb", [1, 3]), ("", [0])]
    assert {rows[0][name] for name in ("key", "own_key", "hash", "odd.name")} == {
        "extra"
    }
