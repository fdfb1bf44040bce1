"""Connected components and community detection on undirected graphs by iterative contraction."""

from collections.abc import Callable
from functools import reduce
from itertools import count

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from kickstand.operators.reshape import stack
from kickstand.sources.scratch import materialize


def connected_components(edges: DataFrame) -> DataFrame:
    """Label each `node` in the edges (`src`, `dst`) with its connected component, as `group`.

    Each node takes the label of the highest-ranked node within two hops, ranked pseudo-randomly.
    This contracts a star in one level and shrinks any other graph by a constant fraction per level,
    so even a long chain needs only O(log n) levels. Fully contracted components drop out of later
    levels, so the many small ones are not reprocessed while the few large ones converge.
    See Bögeholz, Brand and Todor, "In-database connected component analysis", 2020.
    """

    def assign_labels(level_edges: DataFrame, seed: Column) -> DataFrame:
        def rank(node: str) -> Column:
            return F.struct(
                F.xxhash64(seed, node).alias("lot"), F.col(node).alias("node")
            )

        top_node = F.max(F.greatest(rank("src"), rank("dst")))["node"].alias("host")

        def propagate_labels(neighbours: DataFrame) -> DataFrame:
            return neighbours.groupBy(F.col("src").alias("node")).agg(top_node)

        return propagate_labels(
            _relabel_nodes(
                level_edges,
                "dst",
                _filter_reassigned_nodes(propagate_labels(level_edges)),
            )
        )

    symmetric_edges = _symmetrize_edges(edges.withColumn("weight", F.lit(1)))
    return _contract_graph(symmetric_edges, assign_labels, keep_loops=False)


def modularity_communities(edges: DataFrame) -> DataFrame:
    """Label each `node` in the edges (`src`, `dst`, `weight`) with its community, as `group`.

    Starting from singletons, communities merge in parallel into the neighbour with the highest
    modularity gain, until no merge improves modularity. They only merge along an edge, and all
    ties are broken by node values, so the result is deterministic.
    """
    symmetric_edges = _symmetrize_edges(edges)
    total_degree = symmetric_edges.agg(F.sum("weight")).first()[0] or 1
    gain = F.col("weight") - F.col("src_degree") * F.col("dst_degree") / total_degree

    def assign_labels(level_edges: DataFrame, seed: Column) -> DataFrame:
        def rank(node: str) -> Column:
            size_class = F.floor(F.log2(f"{node}_degree")).alias("size_class")
            node_hash = F.xxhash64(seed, node).alias("lot")
            return F.struct(size_class, node_hash, F.col(node).alias("node"))

        degrees = level_edges.groupBy("src").agg(F.sum("weight").cast("double"))
        # The tie-breaker is symmetric, so the globally best edge is chosen by both its endpoints.
        tie_breaker = F.xxhash64(seed, F.least("src", "dst"), F.greatest("src", "dst"))
        improves_modularity = (F.col("src") != F.col("dst")) & (gain > 0)
        candidate = F.when(
            improves_modularity, F.struct(gain, tie_breaker, "dst", "dst_degree")
        )
        merge_target = F.when(rank("src") < rank("dst"), F.col("dst"))
        proposals = (
            level_edges.join(degrees.toDF("dst", "dst_degree"), "dst")
            .join(degrees.toDF("src", "src_degree"), "src")
            .groupBy("src", "src_degree")
            .agg(F.max(candidate).alias("best"))
            .select("src", "src_degree", "best.dst", "best.dst_degree")
            .select(
                F.col("src").alias("node"),
                F.coalesce(merge_target, "src").alias("host"),
            )
        )
        # Merge smaller communities into larger ones, unless the target is itself being reassigned.
        reassigned = _filter_reassigned_nodes(proposals).select(
            F.col("node").alias("host"), F.lit(True).alias("leaves")
        )
        label = F.when(F.col("leaves"), F.col("node")).otherwise(F.col("host"))
        return proposals.join(reassigned, "host", "left").select(
            "node", label.alias("host")
        )

    return _contract_graph(symmetric_edges, assign_labels, keep_loops=True)


def _symmetrize_edges(edges: DataFrame) -> DataFrame:
    src, dst = F.col("src"), F.col("dst")
    symmetric_edges = edges.select(
        stack({"src": src, "dst": dst}, {"src": dst, "dst": src}), "weight"
    )
    return _merge_parallel_edges(symmetric_edges)


def _merge_parallel_edges(edges: DataFrame) -> DataFrame:
    return materialize(edges.groupBy("src", "dst").agg(F.sum("weight").alias("weight")))


def _contract_graph(
    edges: DataFrame,
    assign_labels: Callable[[DataFrame, Column], DataFrame],
    keep_loops: bool,
) -> DataFrame:
    """Replace each `node` with its label (`host`) until convergence, then resolve the final labels.

    Labels are resolved from the last level back to the first. Each level is smaller than the one
    before, so only the final join processes all nodes, regardless of the number of levels.
    """
    level_labels = []
    for level in count():
        # String literals, unlike numbers, are not inlined by codegen, so all levels reuse the code.
        level_labels.append(materialize(assign_labels(edges, F.lit(str(level)))))
        reassigned = _filter_reassigned_nodes(level_labels[-1])
        if reassigned.isEmpty():
            break
        edges = _relabel_nodes(
            _relabel_nodes(edges, "src", reassigned), "dst", reassigned
        )
        edges = _merge_parallel_edges(
            edges if keep_loops else edges.filter(F.col("src") != F.col("dst"))
        )
    final_labels = reduce(
        lambda acc, labels: _relabel_nodes(labels, "host", acc), reversed(level_labels)
    )
    return materialize(final_labels.withColumnRenamed("host", "group"))


def _filter_reassigned_nodes(labels: DataFrame) -> DataFrame:
    return labels.filter(F.col("node") != F.col("host"))


def _relabel_nodes(df: DataFrame, column: str, labels: DataFrame) -> DataFrame:
    joined = df.join(labels.toDF(column, "new_name"), column, "left")
    return joined.withColumn(column, F.coalesce("new_name", column)).select(*df.columns)
