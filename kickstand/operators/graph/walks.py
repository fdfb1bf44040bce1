"""PageRank and shortest paths on directed graphs by message passing.

Each node gets a self-loop that carries its state forward. An iteration is then one join and one
aggregation that read the previous state once, so several iterations can run in a single job.
The edges are scanned several times during setup, so they should come from a materialized table.
"""

from itertools import combinations_with_replacement

import numpy as np
from pyspark.sql import DataFrame, GroupedData
from pyspark.sql import functions as F

from kickstand.sources.scratch import materialize

_RANK_STEPS_PER_JOB = 10
_PATH_STEPS_PER_JOB = 5


def page_rank(
    edges: DataFrame, damping: float = 0.85, tolerance: float = 1e-9
) -> DataFrame:
    """Compute the PageRank `score` of each `node` in the edges (`src`, `dst`, `weight`).

    The random walk follows an edge with probability `damping`. Otherwise, and at dangling nodes,
    it teleports to a random node. Scores sum to 1 and are proportional to the solution of
    x = 1 + damping * inflow(x), which needs no global sum per iteration. `tolerance` bounds each
    node's relative residual.
    """
    if not 0 <= damping < 1:
        raise ValueError(f"damping must be at least 0 and below 1, not {damping}")
    out_degrees = materialize(
        edges.groupBy("src").agg(F.sum("weight").alias("outflow"))
    )
    transition_prob = (damping * F.col("weight") / F.col("outflow")).alias("weight")
    links = _with_self_loops(
        edges.join(out_degrees, "src").select("src", "dst", transition_prob)
    )

    steps = range(_RANK_STEPS_PER_JOB)
    history = [
        F.max(F.when(F.col("own"), F.col(f"x{i}"))).alias(f"x{i}") for i in steps
    ]
    updates = [
        (1 + F.sum(F.col("weight") * F.col(f"x{i}"))).alias(f"x{i + 1}") for i in steps
    ]
    ranks = links.filter("own").select("node", F.lit(1.0).alias("x0"))
    residual = np.inf
    while residual > tolerance:
        for i in steps:
            ranks = _group_by_destination(ranks.join(links, "node")).agg(
                *history[: i + 1], updates[i]
            )
        ranks, residual = _extrapolate(materialize(ranks))
    return ranks.select(
        "node", (F.col("x0") / ranks.agg(F.sum("x0")).scalar()).alias("score")
    )


def shortest_paths(edges: DataFrame, sources: DataFrame) -> DataFrame:
    """Compute the shortest `distance` to each `node` reachable via edges (`src`, `dst`, `weight`).

    Paths start at any `node` in `sources`, and weights must be non-negative. `hops` is the minimum
    edge count among the shortest paths. Only nodes that just improved propagate their distance.
    """
    weight_type = edges.schema["weight"].dataType
    paths = materialize(
        sources.select(
            "node",
            F.lit(0).cast(weight_type).alias("distance"),
            F.lit(0).alias("hops"),
            F.lit(True).alias("improved"),
        )
    )
    links = _with_self_loops(edges, paths.select("node"))
    candidate = F.struct(
        (F.col("distance") + F.col("weight")).cast(weight_type).alias("distance"),
        (F.col("hops") + (~F.col("own")).cast("int")).alias("hops"),
        (~F.col("own")).alias("improved"),
    )
    while not paths.filter("improved").isEmpty():
        for _ in range(_PATH_STEPS_PER_JOB):
            messages = paths.join(links, "node").filter(
                F.col("own") | F.col("improved")
            )
            paths = (
                _group_by_destination(messages)
                .agg(F.min(candidate).alias("best"))
                .select("node", "best.*")
            )
        paths = materialize(paths)
    return paths.drop("improved")


def _with_self_loops(
    edges: DataFrame, extra_nodes: DataFrame | None = None
) -> DataFrame:
    nodes = edges.select(F.explode(F.array("src", "dst")).alias("src"))
    if extra_nodes is not None:
        nodes = nodes.union(extra_nodes)
    loops = nodes.distinct().select(
        "src", F.col("src").alias("dst"), F.lit(0).alias("weight")
    )
    links = edges.withColumn("own", F.lit(False)).unionByName(
        loops.withColumn("own", F.lit(True))
    )
    return materialize(links.withColumnRenamed("src", "node"))


def _group_by_destination(messages: DataFrame) -> GroupedData:
    return messages.groupBy(F.col("dst").alias("node"))


def _extrapolate(ranks: DataFrame) -> tuple[DataFrame, float]:
    """Return the minimum-residual combination of the iterates x1, x2, ... and its residual.

    Uses reduced rank extrapolation (Sidi, 2008) to cancel the slowly converging modes of sparsely
    connected regions, saving about two thirds of the iterations. Only a small Gram matrix is
    collected to the driver.
    """
    iterates = [F.col(name) for name in ranks.columns[1:]]
    scale = F.sqrt(F.greatest(iterates[-1], F.lit(1.0)))
    size = len(iterates) - 1
    deltas = ranks.select(
        *(((iterates[i + 1] - iterates[i]) / scale).alias(f"d{i}") for i in range(size))
    )
    pairs = list(combinations_with_replacement(range(size), 2))
    dot_products = deltas.selectExpr(
        *(f"coalesce(sum(d{i} * d{j}), 0)" for i, j in pairs)
    ).first()
    gram = np.zeros((size, size))
    for (i, j), value in zip(pairs, dot_products):
        gram[i, j] = gram[j, i] = value

    norms = np.sqrt(np.diag(gram))
    if norms.min() == 0:
        return ranks.select("node", iterates[-1].alias("x0")), 0.0
    correlations = gram / np.outer(norms, norms) + 1e-13 * np.eye(size)
    coeffs = np.linalg.solve(correlations, 1 / norms) / norms
    coeffs /= coeffs.sum()
    estimate = sum(
        float(coeff) * iterate for coeff, iterate in zip(coeffs, iterates[1:])
    )
    return ranks.select("node", estimate.alias("x0")), float(
        np.sqrt(abs(coeffs @ gram @ coeffs))
    )
