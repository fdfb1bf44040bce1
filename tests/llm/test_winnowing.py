"""Test winnowing against a reference that uses a rolling hash and scans every window."""

import pytest
from pyspark.sql import functions as F
from xxhash import xxh64_intdigest

from kickstand.llm.winnowing import (
    format_fingerprint,
    jaccard_similarity,
    matching_positions,
    winnow,
    with_fingerprints,
)
from tests.building import make_df
from tests.llm.corpora import documents, edge_case_documents, random_text, words
from tests.planning import plan_of


def rotate_left(value, bits):
    return (value << bits | value >> 64 - bits) % 2**64


def brute_force_winnowing(text, gram_words, window):
    word_hashes = [xxh64_intdigest(word.encode(), 42) for word in words(text)]
    hashes, rolling_hash = [], 0
    for pos, incoming in enumerate(word_hashes):
        outgoing = (
            rotate_left(word_hashes[pos - gram_words], gram_words)
            if pos >= gram_words
            else 0
        )
        rolling_hash = rotate_left(rolling_hash, 1) ^ outgoing ^ incoming
        if pos + 1 >= min(gram_words, len(word_hashes)):
            hashes.append(rolling_hash - (rolling_hash >> 63 << 64))
    selected_positions = {
        min(
            range(len(hashes))[start : start + window],
            key=lambda pos: (hashes[pos], -pos),
        )
        for start in range(max(len(hashes) - window + 1, bool(hashes)))
    }
    return [(pos, hashes[pos]) for pos in sorted(selected_positions)]


@pytest.mark.parametrize("gram_words, window", [(5, 8), (2, 5), (1, 1)])
def test_selects_rightmost_minimum_hash_in_each_window(spark, gram_words, window):
    rows = (
        edge_case_documents()
        + [(n, random_text(n, n, vocabulary=2)) for n in range(40)]
        + [(50, "a " * 30)]
    )
    for row in with_fingerprints(documents(spark, rows), gram_words, window).collect():
        assert list(map(tuple, row.fingerprint)) == brute_force_winnowing(
            row.text, gram_words, window
        )


def test_detects_twelve_word_overlaps_and_ignores_four_word_overlaps(spark):
    def make_overlapping_pair(seed, size):
        return (
            f"{random_text((seed, side), 30)} {random_text(seed, size)} {side}"
            for side in "ab"
        )

    rows = [
        (size, *make_overlapping_pair(seed, size))
        for seed in range(100)
        for size in (4, 12)
    ]
    rows += [(0, None, " "), (0, "same text", "same\ntext")]
    pairs_df = make_df(spark, "shared int, a string, b string", rows)
    for overlap, similarity in pairs_df.select(
        "shared", jaccard_similarity(winnow("a"), winnow("b"))
    ).collect():
        assert {0: similarity == 1, 4: similarity == 0, 12: 0 < similarity < 1}[overlap]


def test_matching_positions_refer_to_the_same_words_in_both_texts(spark):
    passage = random_text("passage", 12)
    rows = [
        (f"{random_text(n, n)} {passage} {passage}", f"{random_text(1, 9)} {passage}")
        for n in (0, 40)
    ]
    rows += [
        ("a " * 30, "b " + "a " * 30),
        (random_text("long", 70_000),) * 2,
        (None, passage),
        ("", ""),
    ]
    pairs_df = make_df(spark, "a string, b string", rows)

    def get_first_positions(text):
        return {h: pos for pos, h in reversed(brute_force_winnowing(text, 5, 8))}

    for a, b, matches in pairs_df.withColumn(
        "found", matching_positions(winnow("a"), winnow("b"))
    ).collect():
        positions_a, positions_b, words_a, words_b = (
            get_first_positions(a),
            get_first_positions(b),
            words(a),
            words(b),
        )
        shared_hashes = positions_a.keys() & positions_b.keys()
        assert list(map(tuple, matches)) == sorted(
            (positions_a[h], positions_b[h]) for h in shared_hashes
        )
        assert bool(matches) == bool(a)
        assert all(
            words_a[pos_a : pos_a + 5] == words_b[pos_b : pos_b + 5]
            for pos_a, pos_b in matches
        )


def test_fingerprinting_uses_no_python_udf_or_shuffle(spark):
    fingerprints_df = with_fingerprints(documents(spark, [(1, "word")]))
    assert fingerprints_df.select(format_fingerprint(F.col("fingerprint"))).first()[
        0
    ] == (f"0:{xxh64_intdigest(b'word', 42):X}")
    plan = plan_of(with_fingerprints(spark.range(9).selectExpr("string(id) AS text")))
    assert not any(node in plan for node in ("Python", "Arrow", "Exchange"))
