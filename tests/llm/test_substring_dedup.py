"""Tests for substring deduplication against a brute-force sliding-window reference."""

from collections import Counter

import pytest

from kickstand.llm import block_index
from kickstand.llm.substring_dedup import remove_repeated_passages
from tests.llm.corpora import (
    documents,
    edge_case_documents,
    overlapping_documents,
    random_text,
    flagged_ranges,
    words,
)


def brute_force_substring_dedup(rows, window):
    def iter_windows(text):
        tokens = words(text)
        return (
            " ".join(tokens[start : start + window])
            for start in range(len(tokens) - window + 1)
        )

    min_doc_ids = {}
    for doc_id, text in rows:
        for passage in iter_windows(text) if doc_id is not None else ():
            min_doc_ids[passage] = min(doc_id, min_doc_ids.get(passage, doc_id))
    for doc_id, text in rows:
        drop_mask = [False] * len(words(text))
        for start, passage in enumerate(iter_windows(text)):
            if doc_id is not None and min_doc_ids[passage] < doc_id:
                drop_mask[start : start + window] = [True] * window
        deduped = " ".join(
            word for word, removed in zip(words(text), drop_mask) if not removed
        )
        yield doc_id, len(drop_mask), sum(drop_mask), flagged_ranges(
            drop_mask
        ), deduped, (deduped if any(drop_mask) else text)


def assert_matches_brute_force(spark, rows, window, **options):
    actual = Counter(
        (
            r.doc_id,
            r.n_words,
            r.n_removed,
            tuple(r.removed),
            " ".join(r.kept_words),
            r.text,
        )
        for r in remove_repeated_passages(
            documents(spark, rows), window, **options
        ).collect()
    )
    assert actual == Counter(brute_force_substring_dedup(rows, window))


def test_removes_50_word_but_not_49_word_duplicates_at_every_offset(spark):
    rows = edge_case_documents()
    for offset in range(27):
        for size in (49, 50, 130):
            passage = random_text((offset, size), size)
            doc_id = len(rows)
            respaced = passage.replace(" ", " \n")
            rows += [
                (doc_id + 1, f"b {respaced} d"),
                (doc_id, f"{random_text(doc_id, offset)} {passage}"),
            ]
    repeated = random_text("twice", 60)
    common = random_text("common", 70)
    rows += [
        (500, f"{repeated} {repeated}"),
        (501, repeated.upper()),
        (502, "la " * 60),
        (503, "la " * 900),
    ]
    rows += [
        (n, f"{random_text(n, n % 31)} {common} {random_text(-n, n % 7)}")
        for n in range(600, 750)
    ]
    rows += [(9100, random_text("long", 70_000)[-5000:])]
    assert_matches_brute_force(spark, rows, 50)


@pytest.mark.parametrize("window, crowd", [(8, 1000), (9, 2), (20, 4), (1, 16)])
def test_removes_overlapping_duplicates_across_batches_and_skewed_buckets(
    spark, monkeypatch, window, crowd
):
    monkeypatch.setattr(block_index, "_TEXT_BYTES_PER_BATCH", 5000)
    rows = overlapping_documents(window, 120, ["a", "aa", "ab", "ba", "é"], " ")
    assert_matches_brute_force(spark, rows, window, crowd=crowd)
