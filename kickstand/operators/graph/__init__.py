"""Graph algorithms on edge DataFrames, implemented as iterative joins and aggregations.

Intermediate results are materialized to shared storage. This truncates the lineage, so plans stay
short and losing an executor only requires recomputing the current step.
"""

from kickstand.operators.graph.grouping import (
    connected_components,
    modularity_communities,
)
from kickstand.operators.graph.walks import page_rank, shortest_paths

__all__ = [
    "connected_components",
    "modularity_communities",
    "page_rank",
    "shortest_paths",
]
