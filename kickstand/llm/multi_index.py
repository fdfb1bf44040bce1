"""Approximate nearest neighbour search by inner product, using an inverted multi-index.

The two halves of a vector are quantized separately, and the pair of centroids identifies its cell.
A query probes cells in order of summed distance, and the entries in the probed cells are reranked
by exact score. See Babenko and Lempitsky, "The inverted multi-index", 2012.
"""

import heapq
import json
import math
from collections.abc import Iterator
from dataclasses import dataclass, replace

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame, GroupedData, SparkSession, Window
from pyspark.sql import functions as F

from kickstand.llm.batches import map_rows
from kickstand.llm.documents import bounded_sample, shuffle_partitions
from kickstand.sources.folders import Folder
from kickstand.sources.scratch import materialize

_METADATA_FILE = "index.json"
_KMEANS_ITERATIONS = 12
_MIN_CENTROIDS, _MAX_CENTROIDS = 64, 512
# With fewer entries per cell, the heap traversal costs more than scoring the entries.
_ENTRIES_PER_CELL = 64
_CALIBRATION_QUERIES = 512
_QUERY_BATCH_SIZE = 256
_RESULT_SCHEMA = pa.schema(
    {"query_id": pa.int64(), "vec_id": pa.int64(), "score": pa.float64()}
)


@dataclass(frozen=True)
class Codebooks:
    """Centroids for the first and second halves of the vectors."""

    first: np.ndarray
    second: np.ndarray

    @property
    def dimension(self) -> int:
        """The dimension of a full vector."""
        return self.first.shape[1] + self.second.shape[1]

    def cells(self, vectors: np.ndarray) -> np.ndarray:
        """Return the cell id of each vector."""
        first_half, second_half = np.split(vectors, [self.first.shape[1]], axis=1)
        return _nearest(first_half, self.first) * len(self.second) + _nearest(
            second_half, self.second
        )

    def distances(self, query: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Return the distances (negated inner products) from each query half to its centroids."""
        first_half, second_half = np.split(query, [self.first.shape[1]])
        return -(self.first @ first_half), -(self.second @ second_half)

    def walk(self, query: np.ndarray) -> Iterator[int]:
        """Yield cells by ascending summed distance. The heap holds each active row's next cell."""
        row_distances, column_distances = self.distances(query)
        rows = np.argsort(row_distances).tolist()
        columns = np.argsort(column_distances).tolist()
        row_distances = row_distances[rows].tolist()
        column_distances = column_distances[columns].tolist()
        heap = [(row_distances[0] + column_distances[0], 0, 0)]
        while heap:
            _, row, column = heapq.heappop(heap)
            yield rows[row] * len(columns) + columns[column]
            if column + 1 < len(columns):
                heapq.heappush(
                    heap,
                    (
                        row_distances[row] + column_distances[column + 1],
                        row,
                        column + 1,
                    ),
                )
            if column == 0 and row + 1 < len(rows):
                heapq.heappush(
                    heap, (row_distances[row + 1] + column_distances[0], row + 1, 0)
                )


@dataclass(frozen=True)
class MultiIndex:
    """All valid vectors with their cell ids, and the number of non-empty cells a query probes."""

    codebooks: Codebooks
    entries: DataFrame
    cell_sizes: np.ndarray
    probes: int

    @classmethod
    def build(
        cls,
        vectors: DataFrame,
        num_centroids: int | None = None,
        sample_size: int = 20_000,
        k: int = 20,
        recall: float = 0.96,
    ) -> "MultiIndex":
        """Index the `vec_id` and `embedding` rows that pass `filter_valid_vectors`.

        Fits `num_centroids` centroids per half on a sample of at most `sample_size` vectors. The
        default grows with the square root of the row count, from 64 to 512. An exhaustive search
        for a second sample of 512 then calibrates the number of probes needed to reach the target
        `recall` for the `k` nearest neighbours. Larger tables have closer neighbours, so a query
        scans a smaller fraction of the rows. Shorter vectors are zero-padded to the length of the
        longest.
        """
        valid_vectors = materialize(filter_valid_vectors(vectors))
        num_vectors, max_dimension = valid_vectors.agg(
            F.count("*"), F.max(F.size("embedding"))
        ).first()
        dimension, num_centroids = (
            max_dimension or 1,
            num_centroids or _choose_centroid_count(num_vectors),
        )
        sampled_embeddings = bounded_sample(
            valid_vectors, "vec_id", sample_size
        ).toArrow()["embedding"]
        sample = np.unique(_to_matrix(sampled_embeddings, dimension), axis=0)
        halves = np.split(sample, [(dimension + 1) // 2], axis=1)
        codebooks = Codebooks(*(_k_means(half, num_centroids) for half in halves))

        @F.arrow_udf("long")
        def assign_cells(embeddings: pa.Array) -> pa.Array:
            return pa.array(codebooks.cells(_to_matrix(embeddings, dimension)))

        entries = materialize(
            valid_vectors.withColumn("cell", assign_cells("embedding"))
        )
        cell_sizes = np.zeros(len(codebooks.first) * len(codebooks.second), np.int64)
        for cell, size in entries.groupBy("cell").count().collect():
            cell_sizes[cell] = size
        exhaustive_index = cls(codebooks, entries, cell_sizes, probes=len(cell_sizes))
        # Calibrating on the training sample, or on duplicate vectors, would overestimate recall.
        calibration_queries = bounded_sample(
            valid_vectors, F.struct(F.lit("trial"), "vec_id"), _CALIBRATION_QUERIES
        )
        calibration_queries = materialize(
            calibration_queries.groupBy("embedding").agg(
                F.min("vec_id").alias("vec_id")
            )
        )
        return replace(
            exhaustive_index,
            probes=_estimate_probe_count(
                exhaustive_index, calibration_queries, k, recall
            ),
        )

    def save(self, path: str) -> None:
        """Write the index atomically to a new folder."""
        arrays = (self.codebooks.first, self.codebooks.second, self.cell_sizes)
        with Folder(self.entries.sparkSession, path).publish() as staging:
            self.entries.write.parquet((staging / "entries").path)
            staging.write_note(
                _METADATA_FILE,
                json.dumps([self.probes, *(array.tolist() for array in arrays)]),
            )

    @classmethod
    def load(cls, spark: SparkSession, path: str) -> "MultiIndex":
        """Load an index written by `save`."""
        folder = Folder(spark, path)
        probes, *arrays = json.loads(folder.read_note(_METADATA_FILE))
        first, second, cell_sizes = map(np.array, arrays)
        entries = spark.read.parquet((folder / "entries").path)
        return cls(Codebooks(first, second), entries, cell_sizes, probes)

    def search(
        self,
        queries: DataFrame,
        k: int = 20,
        shard_size: int = 16_384,
        block_size: int = 2048,
    ) -> DataFrame:
        """Return each query's approximate top `k`: `query_id`, `rank` from 1, `vec_id` and `score`.

        The score is the exact inner product in double precision, with ties broken by smaller id.
        The entry with the query's own id is excluded. A query probes additional cells until it has
        enough candidates, so it gets fewer than `k` results only if the index is exhausted.

        Entries are ordered by cell and split into shards of about `shard_size`, so even a heavily
        skewed cell is distributed. Each task handles one shard and up to about `block_size` of the
        queries that probe it, so a shard is replicated only as often as its query load requires.
        Neither size affects the result.
        """
        # Cell traversal is expensive relative to the size of a query, so repartition for parallelism.
        valid_queries = filter_valid_vectors(queries).repartition(
            shuffle_partitions(queries)
        )
        codebooks = self.codebooks
        cell_sizes = self.cell_sizes
        probes = self.probes
        cell_offsets = cell_sizes.cumsum() - cell_sizes

        def route_queries(rows: Iterator[tuple]) -> Iterator[tuple]:
            sizes = cell_sizes.tolist()
            offsets = cell_offsets.tolist()
            for query_id, embedding in rows:
                query = np.pad(embedding, (0, codebooks.dimension))[
                    : codebooks.dimension
                ]
                cells_by_shard, num_probed, num_candidates = {}, 0, 0
                for cell in filter(sizes.__getitem__, codebooks.walk(query)):
                    first = offsets[cell]
                    last = offsets[cell] + sizes[cell] - 1
                    for shard in range(first // shard_size, last // shard_size + 1):
                        cells_by_shard.setdefault(shard, []).append(cell)
                    num_probed = num_probed + 1
                    num_candidates = num_candidates + sizes[cell]
                    if num_probed >= probes and num_candidates > k:
                        break
                yield from (
                    (shard, query_id, query, cells)
                    for shard, cells in cells_by_shard.items()
                )

        @F.arrow_udf("long")
        def assign_shards(cells: pa.Array, hashes: pa.Array) -> pa.Array:
            cells = cells.to_numpy()
            return pa.array(
                (cell_offsets[cells] + hashes.to_numpy() % cell_sizes[cells])
                // shard_size
            )

        def rerank(shard_queries: pa.Table, entries: pa.Table) -> pa.Table:
            return _rerank(shard_queries, entries, codebooks.dimension, k)

        schema = "shard long, query_id long, query array<double>, cells array<int>"
        routed_queries = materialize(
            map_rows(valid_queries, route_queries, schema, large_rows=True)
        )
        num_blocks = F.ceil(F.count("*") / block_size).cast("int")
        blocks_per_shard = materialize(
            routed_queries.groupBy("shard").agg(num_blocks.alias("blocks"))
        )

        def group_by_block(df: DataFrame, block: Column) -> GroupedData:
            with_blocks = df.join(blocks_per_shard, "shard").select(
                *df.columns, block.alias("block")
            )
            return with_blocks.groupBy("shard", "block")

        sharded_entries = self.entries.withColumn(
            "shard", assign_shards("cell", F.xxhash64("vec_id"))
        )
        candidates = (
            group_by_block(routed_queries, F.pmod(F.hash("query_id"), "blocks"))
            .cogroup(
                group_by_block(
                    sharded_entries,
                    F.explode(F.sequence(F.lit(0), F.col("blocks") - 1)),
                )
            )
            .applyInArrow(rerank, "query_id long, vec_id long, score double")
        )
        rank_window = Window.partitionBy("query_id").orderBy(F.desc("score"), "vec_id")
        rank = F.row_number().over(rank_window).alias("rank")
        return candidates.select("query_id", rank, "vec_id", "score").filter(
            F.col("rank") <= k
        )

    def measure_recall(
        self, queries: DataFrame, k: int = 20, max_queries: int = 1000
    ) -> float:
        """Measure the recall@k of `search` on a sample of the queries.

        Ground truth comes from an exhaustive search. Returns 1 if there are no true neighbours.
        """
        sample = materialize(
            bounded_sample(filter_valid_vectors(queries), "vec_id", max_queries)
        )
        ground_truth = replace(self, probes=len(self.cell_sizes)).search(sample, k)
        retrieved = self.search(sample, k).select(
            "query_id", "vec_id", F.lit(1).alias("hit")
        )
        joined = ground_truth.join(
            materialize(retrieved), ["query_id", "vec_id"], "left"
        )
        num_hits, num_expected = joined.agg(F.count("hit"), F.count("*")).first()
        return num_hits / num_expected if num_expected else 1.0


def filter_valid_vectors(vectors: DataFrame) -> DataFrame:
    """Drop invalid vectors and deduplicate by `vec_id`.

    A row is invalid if its id or vector is null, or the vector is all zeros or has a null or
    non-finite component. Among valid rows with the same id, the smallest vector is kept.
    """
    is_finite = F.forall("embedding", lambda value: F.abs(value) < math.inf)
    is_nonzero = F.exists("embedding", lambda value: value != 0)
    return (
        vectors.filter(F.isnotnull("vec_id") & is_finite & is_nonzero)
        .groupBy(F.col("vec_id").cast("long").alias("vec_id"))
        .agg(F.min("embedding").alias("embedding"))
    )


def _rerank(
    shard_queries: pa.Table, entries: pa.Table, dimension: int, k: int
) -> pa.Table:
    """Return each query's top `k` entries from the cells it probes in one shard."""
    results = [_RESULT_SCHEMA.empty_table()]
    entries = entries.sort_by("cell")
    ids = entries["vec_id"].to_numpy()
    vectors = _to_matrix(entries["embedding"], dimension)
    cells = entries["cell"].to_numpy()
    for batch in (
        shard_queries.combine_chunks().to_batches(_QUERY_BATCH_SIZE) if len(ids) else ()
    ):
        queries = _to_matrix(batch["query"], dimension)
        query_ids = batch["query_id"].to_numpy()
        scores = np.full((len(queries), len(ids)), -np.inf)
        probed_cells = pc.list_flatten(batch["cells"]).to_numpy()
        query_indices = np.repeat(
            np.arange(len(queries)), pc.list_value_length(batch["cells"])
        )
        order = np.argsort(probed_cells)
        unique_cells, starts = np.unique(probed_cells[order], return_index=True)
        lows = np.searchsorted(cells, unique_cells)
        highs = np.searchsorted(cells, unique_cells, "right")
        for rows, low, high in zip(
            np.split(query_indices[order], starts[1:]), lows, highs
        ):
            # Unlike matmul, einsum sums every pair in the same order, so equal vectors tie exactly.
            scores[rows, low:high] = np.einsum(
                "qd,ed->qe", queries[rows], vectors[low:high]
            )
        scores[query_ids[:, None] == ids] = -np.inf
        limit = min(k, len(ids))
        for query_id, query_scores in zip(query_ids, scores):
            top_indices = np.flatnonzero(
                (query_scores >= np.partition(query_scores, -limit)[-limit])
                & (query_scores > -np.inf)
            )
            top_indices = top_indices[
                np.lexsort((ids[top_indices], -query_scores[top_indices]))[:limit]
            ]
            columns = [
                np.full(len(top_indices), query_id),
                ids[top_indices],
                query_scores[top_indices],
            ]
            results.append(pa.table(columns, schema=_RESULT_SCHEMA))
    return pa.concat_tables(results).combine_chunks()


def _estimate_probe_count(
    exhaustive_index: MultiIndex, calibration_queries: DataFrame, k: int, recall: float
) -> int:
    """Estimate how many non-empty cells to probe to reach `recall` on a small calibration set."""
    ground_truth = materialize(exhaustive_index.search(calibration_queries, k)).join(
        exhaustive_index.entries, "vec_id"
    )
    cells_by_query = dict(
        ground_truth.groupBy("query_id").agg(F.collect_list("cell")).collect()
    )
    codebooks = exhaustive_index.codebooks
    query_table = calibration_queries.toArrow()
    probe_depths = []
    queries = _to_matrix(query_table["embedding"], codebooks.dimension)
    for query_id, query in zip(query_table["vec_id"].to_pylist(), queries):
        distances = np.add.outer(*codebooks.distances(query)).ravel()
        sorted_distances = np.sort(distances[exhaustive_index.cell_sizes > 0])
        probe_depths += [
            *sorted_distances.searchsorted(
                distances[cells_by_query.get(query_id, [])], "right"
            )
        ]
    return (
        int(np.quantile(probe_depths, recall, method="higher")) if probe_depths else 1
    )


def _choose_centroid_count(num_vectors: int) -> int:
    return min(
        max(math.isqrt(num_vectors // _ENTRIES_PER_CELL), _MIN_CENTROIDS),
        _MAX_CENTROIDS,
    )


def _k_means(points: np.ndarray, num_centroids: int) -> np.ndarray:
    if not points.size:
        return np.zeros((1, points.shape[1]))
    centroids = np.random.default_rng(0).permutation(np.unique(points, axis=0))[
        :num_centroids
    ]
    for _ in range(_KMEANS_ITERATIONS):
        membership = _nearest(points, centroids) == np.arange(len(centroids))[:, None]
        cluster_sizes = membership.sum(axis=1, keepdims=True)
        centroids = np.where(
            cluster_sizes > 0,
            membership @ points / np.maximum(cluster_sizes, 1),
            centroids,
        )
    return centroids


def _nearest(points: np.ndarray, centroids: np.ndarray) -> np.ndarray:
    return ((centroids**2).sum(axis=1) - 2 * points @ centroids.T).argmin(axis=1)


def _to_matrix(vectors: pa.Array | pa.ChunkedArray, dimension: int) -> np.ndarray:
    matrix = np.zeros((len(vectors), dimension))
    lengths = pc.list_value_length(vectors).to_numpy()
    matrix[np.arange(dimension) < lengths[:, None]] = pc.list_flatten(
        vectors
    ).to_numpy()
    return matrix
