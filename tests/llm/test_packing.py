"""Tests for length bucketing against a brute-force search over bucket boundaries."""

from collections import Counter, defaultdict
from itertools import combinations

from hypothesis import given, settings
from hypothesis import strategies as st
from pyspark.sql import functions as F

from kickstand.llm.documents import split_words
from kickstand.llm.packing import fill_batches, optimal_boundaries, pack_into_batches
from kickstand.session import temporary_settings
from tests.building import make_df
from tests.llm.corpora import (
    row_multiset,
    documents,
    edge_case_documents,
    random_text,
    words,
)


def padding(histogram, boundaries):
    return sum(
        n * min(b - size for b in boundaries if b >= size)
        for size, n in histogram.items()
    )


def brute_force_min_padding(histogram, buckets):
    *shorter_lengths, max_length = sorted(histogram)
    candidates = combinations(shorter_lengths, min(buckets - 1, len(shorter_lengths)))
    return min(
        padding(histogram, [*boundaries, max_length]) for boundaries in candidates
    )


@settings(deadline=None, max_examples=300)
@given(
    st.dictionaries(st.integers(1, 40), st.integers(1, 9), min_size=1, max_size=11),
    st.integers(1, 6),
)
def test_optimal_boundaries_minimize_padding(histogram, buckets):
    boundaries = optimal_boundaries(histogram, buckets)
    assert boundaries == sorted(set(boundaries)) and len(boundaries) <= buckets
    assert padding(histogram, boundaries) == brute_force_min_padding(histogram, buckets)


def test_packs_every_token_once_into_full_batches_with_minimal_padding(spark):
    rows = (
        edge_case_documents()
        + [(n, random_text(n, n * n % 97)) for n in range(200)]
        + [(7, "a b c")] * 150
    )
    docs = documents(spark, rows)
    options = {"max_length": 40, "buckets": 3, "batch_tokens": 130}
    with temporary_settings(
        spark, {"spark.sql.adaptive.coalescePartitions.enabled": "false"}
    ):
        packed = pack_into_batches(docs, **options).collect()
    repacked_df = pack_into_batches(docs.repartition(4), **options)
    assert row_multiset(repacked_df, "*") == Counter(map(tuple, packed))

    sizes = [(doc_id, len(words(text))) for doc_id, text in rows]
    chunks = [
        (i, start, min(40, size - start))
        for i, size in sizes
        for start in range(0, size or 1, 40)
    ]
    assert Counter(row[:3] for row in packed) == Counter(chunks)
    histogram = Counter(size for _, _, size in chunks if size)
    assert sum(row.padding for row in packed) == brute_force_min_padding(histogram, 3)

    batches = defaultdict(list)
    for row in packed:
        batches[row.batch_id].append(row)
    assert {row.n_tokens for row in batches.pop(None)} == {0}
    assert sorted(batches) == list(range(len(batches)))
    for batch_id, batch in batches.items():
        (length,) = {row.bucket_length for row in batch} | {
            r.n_tokens + r.padding for r in batch
        }
        assert sorted(row.slot for row in batch) == list(range(len(batch)))
        is_last = (
            batch_id + 1 not in batches
            or batches[batch_id + 1][0].bucket_length != length
        )
        assert len(batch) == 130 // length or (is_last and len(batch) < 130 // length)


def test_accepts_precomputed_length_column(spark):
    docs = make_df(spark, "doc_id long, n_tokens int", [(1, 5), (2, None), (3, -4)])
    packed = row_multiset(
        pack_into_batches(docs, F.col("n_tokens")), "doc_id", "n_tokens", "batch_id"
    )
    assert set(packed) == {(1, 5, 0), (2, 0, None), (3, 0, None)}


def test_filled_batches_match_layout_and_contain_every_token_once(spark):
    rows = edge_case_documents() + [(n, random_text(n, n)) for n in range(150)]
    docs = documents(spark, rows)
    options = {"max_length": 64, "buckets": 4, "batch_tokens": 256}
    chunks, assignments = Counter(), Counter()
    for batch in fill_batches(docs, split_words(), "<pad>", **options).collect():
        assert len(batch.sequences) * batch.bucket_length <= 256
        for slot, (actual_slot, doc_id, start, size, tokens) in enumerate(
            batch.sequences
        ):
            assert actual_slot == slot and tokens[size:] == ["<pad>"] * (
                batch.bucket_length - size
            )
            chunks[doc_id, start, tuple(tokens[:size])] += 1
            assignments[doc_id, start, batch.batch_id, slot] += 1

    assert chunks == Counter(
        (doc_id, start, tuple(doc_tokens[start : start + 64]))
        for doc_id, doc_tokens in ((doc_id, words(text)) for doc_id, text in rows)
        for start in range(0, len(doc_tokens), 64)
    )
    layout = pack_into_batches(docs, **options).filter("n_tokens > 0")
    assert assignments == row_multiset(layout, "doc_id", "start", "batch_id", "slot")


def test_pads_token_ids_and_skips_empty_documents(spark):
    rows = [(1, [7, 8, 9]), (2, [5]), (3, []), (4, None)]
    docs = make_df(spark, "doc_id long, ids array<int>", rows)
    (batch,) = fill_batches(docs, F.col("ids"), 0, buckets=1).collect()
    assert {row.doc_id: row.tokens for row in batch.sequences} == {
        1: [7, 8, 9],
        2: [5, 0, 0],
    }
    assert fill_batches(docs.limit(0), F.col("ids"), 0).collect() == []
