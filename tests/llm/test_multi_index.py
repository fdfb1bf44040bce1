"""Tests for multi-index search against brute-force nearest neighbour search."""

from collections import defaultdict
from dataclasses import replace

import numpy as np
import pytest
from pyspark.sql import functions as F

from kickstand.llm.multi_index import Codebooks, MultiIndex
from tests.building import make_df

INVALID_VECTORS = [
    None,
    [],
    [0.0] * 16,
    [1.0, None],
    [float("nan"), 1.0],
    [1.0, float("-inf")],
]


def table(spark, rows):
    vectors = make_df(spark, "vec_id long, embedding array<float>", rows)
    return vectors.withColumns(
        dict.fromkeys(("cell", "shard", "score", "rank"), F.lit("extra"))
    )


def neighbour_lists(results_df):
    neighbours = defaultdict(list)
    for row in sorted(results_df.collect()):
        neighbours[row.query_id].append((row.vec_id, row.score))
        assert row.rank == len(neighbours[row.query_id])
    return neighbours


@pytest.fixture(scope="module")
def points():
    """Random vectors with varying norms, a third of which are identical."""
    rng = np.random.default_rng(1)
    points = rng.normal(size=(1500, 16)) * rng.uniform(0.5, 2, size=(1500, 1))
    points[::3] = points[0]
    return points.astype(np.float32).astype(float)


@pytest.fixture(scope="module")
def vectors(spark, points):
    rows = [*enumerate(points.tolist()), (20, points[20].tolist()), (None, [9.0] * 16)]
    return table(
        spark,
        rows + [(2000 + 20 * n, vector) for n, vector in enumerate(INVALID_VECTORS)],
    )


@pytest.fixture(scope="module")
def index(vectors):
    return MultiIndex.build(vectors, sample_size=700)


@pytest.fixture(scope="module")
def truth(points):
    def find_exact_neighbours(query):
        scores = (points * points[query]).sum(axis=1)
        ranked_ids = sorted(
            set(range(len(points))) - {query}, key=lambda n: (-scores[n], n)
        )
        return ranked_ids[:20]

    return {query: find_exact_neighbours(query) for query in range(0, len(points), 20)}


def test_probing_subset_of_cells_reaches_90_percent_recall(
    index, vectors, points, truth
):
    assert index.cell_sizes.sum() == len(points)
    assert index.probes < np.count_nonzero(index.cell_sizes) / 2
    queries = vectors.filter("vec_id % 20 = 0")
    actual = neighbour_lists(index.search(queries, shard_size=200, block_size=30))
    assert actual.keys() == truth.keys()
    for query, neighbours in actual.items():
        assert neighbours == sorted(neighbours, key=lambda pair: (-pair[1], pair[0]))
        ids, scores = map(list, zip(*neighbours))
        assert len(set(ids) - {query}) == 20
        assert scores == pytest.approx(points[ids] @ points[query], rel=1e-12)
    recall = np.mean(
        [n in dict(actual[query]) for query in truth for n in truth[query]]
    )
    assert recall >= 0.9 and index.measure_recall(queries) == pytest.approx(recall)


def test_meets_target_recall_when_sample_is_no_larger_than_codebooks(spark):
    points = np.random.default_rng(3).normal(size=(3000, 16))
    vectors = table(spark, [*enumerate(points.tolist())])
    index = MultiIndex.build(vectors, sample_size=64, recall=0.93)
    assert index.measure_recall(vectors.filter("vec_id % 20 = 0")) == pytest.approx(
        0.93, abs=0.02
    )


def test_exhaustive_search_is_exact_and_breaks_ties_by_lowest_id(index, vectors, truth):
    exhaustive_index = replace(index, probes=len(index.cell_sizes))
    actual = neighbour_lists(
        exhaustive_index.search(vectors.filter("vec_id % 20 = 0"), shard_size=200)
    )
    assert {
        query: list(dict(neighbours)) for query, neighbours in actual.items()
    } == truth


def test_small_reloaded_index_returns_all_candidates_and_pads_short_vectors(
    spark, tmp_path
):
    vectors = table(
        spark, [(0, [1.0, 2.0, 3.0]), (1, [-1.0]), (2, [0.0, 1.0]), (2, [5.0, 5.0])]
    )
    MultiIndex.build(vectors).save(f"{tmp_path}/index")
    actual = neighbour_lists(
        MultiIndex.load(spark, f"{tmp_path}/index").search(vectors.filter("vec_id = 0"))
    )
    assert actual == {0: [(2, 2.0), (1, -1.0)]}


def test_walk_visits_every_cell_in_order_of_summed_distance():
    rng = np.random.default_rng(2)
    codebooks = Codebooks(rng.normal(size=(7, 3)), rng.normal(size=(5, 2)))
    query = np.ones(5)
    distances = np.add.outer(*codebooks.distances(query)).ravel()
    assert list(codebooks.walk(query)) == np.argsort(distances).tolist()
