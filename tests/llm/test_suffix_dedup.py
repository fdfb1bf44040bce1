"""Test suffix-array deduplication against brute-force window counts, and run merging against sorting."""

import os
from collections import Counter
from itertools import pairwise

import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from kickstand.llm import suffix_dedup, suffix_runs
from kickstand.llm.batches import common_prefix
from kickstand.llm.suffix_dedup import remove_repeated_bytes
from kickstand.llm.suffix_runs import decode_run, encode_run, merge_runs
from tests.llm.corpora import (
    documents,
    edge_case_documents,
    overlapping_documents,
    random_text,
    flagged_ranges,
)


def brute_force_suffix_dedup(rows, window):
    texts = [(text or "").encode() for _, text in rows]
    counts = Counter(
        t[pos : pos + window] for t in texts for pos in range(len(t) - window + 1)
    )
    for (doc_id, _), text in zip(rows, texts):
        duplicate_mask = [False] * len(text)
        for pos in range(len(text) - window + 1):
            if counts[text[pos : pos + window]] > 1:
                duplicate_mask[pos : pos + window] = [True] * window
        kept_bytes = bytes(
            byte for byte, is_duplicate in zip(text, duplicate_mask) if not is_duplicate
        )
        yield doc_id, len(text), sum(duplicate_mask), flagged_ranges(
            duplicate_mask
        ), kept_bytes


def assert_matches_brute_force(spark, rows, window, **options):
    actual = Counter(
        (
            r.doc_id,
            r.n_bytes,
            r.n_removed,
            tuple(map(tuple, r.removed)),
            bytes(r.kept_bytes),
        )
        for r in remove_repeated_bytes(
            documents(spark, rows), window, **options
        ).collect()
    )
    assert actual == Counter(brute_force_suffix_dedup(rows, window))


def test_removes_only_duplicates_of_at_least_400_bytes(spark):
    rows = edge_case_documents()
    for size in (399, 400, 401, 599, 600, 1500):
        passage = random_text(size, 400)[:size]
        rows += [
            (size, f"{random_text(-size, 50)}<{passage}>"),
            (-size, f"[{passage}]{random_text(size, 0)}"),
        ]
    repeated_text = random_text("twice", 100)
    full_text = random_text("whole", 200)
    rows += [
        (1, f"{repeated_text}|{random_text(1, 99)}/{repeated_text}"),
        (2, "ab" * 200 + "a"),
        (3, "cd" * 201),
    ]
    rows += [(4, full_text[:300]), (5, full_text[300:600]), (6, full_text)]
    # Duplicate the part of the long text that spans the boundary between its first two search chunks.
    rows += [(7, random_text("long", 70_000)[2**18 - 150 : 2**18 + 450])]
    assert_matches_brute_force(spark, rows, 400)


@pytest.mark.parametrize("window, crowd", [(16, 1000), (25, 3), (40, 1000)])
def test_removes_overlapping_duplicates_across_runs_and_skew_thresholds(
    spark, monkeypatch, window, crowd
):
    monkeypatch.setattr(suffix_dedup, "_SUFFIXES_PER_SORT", 40)
    assert_matches_brute_force(
        spark, overlapping_documents(window, 120, list("abcé"), ""), window, crowd=crowd
    )


@pytest.mark.parametrize("crowd", [3, 1000])
def test_small_merge_fan_in_does_not_change_results(spark, monkeypatch, crowd):
    monkeypatch.setattr(suffix_dedup, "_SUFFIXES_PER_SORT", 10)
    monkeypatch.setattr(suffix_dedup, "_RUNS_PER_MERGE", 3)
    assert_matches_brute_force(
        spark, overlapping_documents(crowd, 60, list("abcé"), ""), 20, crowd=crowd
    )


def test_bucket_merge_size_is_bounded_when_all_runs_share_a_passage(monkeypatch):
    merge_sizes = []

    def merge_runs_spy(runs):
        entries = list(merge_runs(runs))
        merge_sizes.append(len(entries))
        return iter(entries)

    monkeypatch.setattr(suffix_dedup, "_SUFFIXES_PER_SORT", 1)
    monkeypatch.setattr(suffix_dedup, "_RUNS_PER_MERGE", 8)
    monkeypatch.setattr(suffix_dedup, "merge_runs", merge_runs_spy)
    spans = {(i.to_bytes(16), 5, 21) for i in range(500)}
    runs = suffix_dedup._build_sorted_runs(
        (((9, b"a passage", b"common "), span) for span in spans), 1
    )
    assert set(suffix_dedup._merge_buckets(runs, 16)) == spans and max(merge_sizes) == 8


def test_splitting_a_multibyte_character_produces_valid_text(spark):
    shared_text = "0123456789abcdefghij"
    docs_df = documents(
        spark, [(1, f"A{shared_text}é!"), (2, f"B{shared_text}è?"), (3, None)]
    )
    rows = remove_repeated_bytes(docs_df, window=16).orderBy("doc_id").collect()
    assert [row.text for row in rows] == ["A\ufffd!", "B\ufffd?", None]
    assert (
        bytes(rows[0].kept_bytes) == b"A\xa9!"
        and rows[0].key == rows[0].start == "extra"
    )


@settings(deadline=None)
@given(st.lists(st.lists(st.text("ab\x00", max_size=6).map(str.encode)), max_size=9))
def test_merge_returns_sorted_suffixes_with_common_prefix_lengths(runs):
    encoded_runs = [
        encode_run((suffix, suffix[::-1]) for suffix in run) for run in runs
    ]
    sorted_suffixes = sorted(suffix for run in runs for suffix in run)
    lcp_lengths = [
        len(os.path.commonprefix(pair)) for pair in pairwise([b"", *sorted_suffixes])
    ]
    expected = [
        (length, suffix, suffix[::-1])
        for length, suffix in zip(lcp_lengths, sorted_suffixes)
    ]
    assert list(merge_runs([decode_run(run) for run in encoded_runs])) == expected


def test_common_prefix_is_encoded_and_compared_once_per_run(monkeypatch):
    bytes_compared = []

    def common_prefix_spy(first, second, known=0):
        bytes_compared.append(common_prefix(first, second, known) - known)
        return known + bytes_compared[-1]

    suffixes = [b"p" * 1000 + b"%03d" % i for i in range(200)]
    runs = [encode_run((suffix, b"") for suffix in suffixes[n::4]) for n in range(4)]
    assert max(map(len, runs)) < 2000
    monkeypatch.setattr(suffix_runs, "common_prefix", common_prefix_spy)
    assert [entry[1] for entry in merge_runs([*map(decode_run, runs)])] == suffixes
    assert sum(bytes_compared) < 4000
