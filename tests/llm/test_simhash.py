"""Tests for SimHash near-duplicate grouping against brute-force pairwise comparison."""

import random
from collections import Counter
from itertools import combinations

import pytest
from xxhash import xxh64_intdigest

from kickstand.llm.simhash import (
    drop_near_duplicates,
    find_hamming_pairs,
    near_duplicate_groups,
)
from tests.building import make_df
from tests.llm.corpora import (
    ascii_lower,
    row_multiset,
    documents,
    edge_case_documents,
    random_text,
    words,
)


def to_signed_int64(value):
    return value - (value >> 63 << 64)


def distance(left, right):
    return ((left ^ right) % 2**64).bit_count()


def fingerprint(text):
    tokens = words(ascii_lower(text or ""))
    shingles = [
        " ".join(tokens[i : i + 3]) for i in range(max(len(tokens) - 2, bool(tokens)))
    ]
    hashes = [xxh64_intdigest(shingle.encode(), 42) for shingle in shingles]
    majority_bits = (
        bit for bit in range(64) if 2 * sum(h >> bit & 1 for h in hashes) > len(hashes)
    )
    return to_signed_int64(sum(1 << bit for bit in majority_bits))


def components(fingerprints):
    groups = {value: {value} for value in fingerprints}
    for left, right in combinations(groups, 2):
        if distance(left, right) <= 2:
            merged = groups[left] | groups[right]
            groups.update(dict.fromkeys(merged, merged))
    return groups


@pytest.fixture(scope="module")
def rows():
    tokens = words(random_text("drift", 600))
    near_duplicates = []
    for step in range(40):
        tokens[step * 15] = "changed"
        near_duplicates.append((100 - step, " ".join(tokens)))
    return (
        edge_case_documents()
        + near_duplicates
        + [(1, "Two WORDS"), (2, "two\nwords"), (3, "a b c d")]
    )


def test_groups_match_connected_components_of_near_duplicate_pairs(spark, rows):
    doc_fingerprints = [(doc_id, fingerprint(text)) for doc_id, text in rows]
    groups = components(value for _, value in doc_fingerprints)
    assert any(
        distance(*pair) > 2
        for group in groups.values()
        for pair in combinations(group, 2)
    )
    expected = Counter(
        (
            doc_id,
            simhash,
            min(
                (i for i, v in doc_fingerprints if v in groups[simhash] and i),
                default=None,
            ),
        )
        for doc_id, simhash in doc_fingerprints
    )
    assert row_multiset(near_duplicate_groups(documents(spark, rows)), "*") == expected


def test_keeps_one_row_with_lowest_id_per_group(spark, rows):
    fingerprints = {text: fingerprint(text) for _, text in rows}
    groups = components(fingerprints.values())
    representatives = {}
    for doc_id, text in sorted(rows, key=lambda row: (row[0] is None, row[0] or 0)):
        representatives.setdefault(min(groups[fingerprints[text]]), doc_id)
    docs = documents(spark, rows)
    deduped_df = drop_near_duplicates(docs)
    assert deduped_df.columns == docs.columns
    actual = Counter(
        (min(groups[fingerprints[row.text]]), row.doc_id)
        for row in deduped_df.collect()
    )
    assert actual == Counter(representatives.items())


@pytest.mark.parametrize(
    "max_distance, crowd", [(2, 1000), (2, 5), (1, 5), (3, 5), (4, 40)]
)
def test_finds_each_hamming_pair_once_with_and_without_skewed_buckets(
    spark, max_distance, crowd
):
    rng = random.Random(max_distance)
    fingerprints = {
        to_signed_int64(
            centre ^ sum(1 << bit for bit in rng.sample(range(64), rng.randrange(4)))
        )
        for centre in (0, 2**64 - 1, rng.getrandbits(64))
        for _ in range(120)
    }
    pairs = [
        pair
        for pair in combinations(sorted(fingerprints), 2)
        if distance(*pair) <= max_distance
    ]
    df = make_df(spark, "fingerprint long", [(value,) for value in fingerprints])
    assert row_multiset(
        find_hamming_pairs(df, max_distance, crowd), "src", "dst"
    ) == Counter(pairs)
