"""Test the graph algorithms against in-memory reference implementations."""

import heapq
from collections import Counter, defaultdict
from decimal import Decimal
from itertools import combinations

import numpy as np
import pytest

from kickstand.operators.graph import (
    connected_components,
    modularity_communities,
    page_rank,
    shortest_paths,
)
from kickstand.plans import network
from kickstand.schema import DESTINATION, MINUTES, ORIGIN
from kickstand.sources.cleaned import load_cleaned
from tests.building import make_df, values
from tests.comparing import run_reference_sql
from tests.planning import recorded_writes

EDGE_SCHEMA = "src int, dst int, weight int"


@pytest.fixture(scope="module")
def cleaned(odd_dir):
    return run_reference_sql(odd_dir, "clean_trips").to_pylist()


def count_one_way_routes(rides) -> Counter:
    return Counter(
        (r[ORIGIN], r[DESTINATION]) for r in rides if r[ORIGIN] != r[DESTINATION]
    )


def solve_page_rank(weights: dict) -> dict:
    node_index = {
        node: i for i, node in enumerate({node for edge in weights for node in edge})
    }
    num_nodes = len(node_index)
    transition_matrix = np.zeros((num_nodes, num_nodes))
    for (src, dst), weight in weights.items():
        transition_matrix[node_index[dst], node_index[src]] = weight
    transition_matrix[:, transition_matrix.sum(axis=0) == 0] = 1
    transition_matrix /= transition_matrix.sum(axis=0)
    scores = np.linalg.solve(
        np.eye(num_nodes) - 0.85 * transition_matrix,
        np.full(num_nodes, 0.15 / num_nodes),
    )
    return dict(zip(node_index, scores))


def partition(groups_df) -> list[list]:
    nodes_by_group = defaultdict(list)
    for node, group in values(groups_df, "node", "group"):
        nodes_by_group[group].append(node)
    return sorted(nodes_by_group.values())


def test_connected_components_handles_long_chains_and_large_stars(spark):
    edges = (
        [(n, n + 1) for n in range(299)]
        + [(300, n) for n in range(301, 400)]
        + [(400, 400)]
    )
    components_df = connected_components(make_df(spark, "src int, dst int", edges))
    assert partition(components_df) == [list(range(300)), list(range(300, 400)), [400]]


def test_converged_components_are_pruned_from_later_levels(spark):
    chain = [(n, n + 1) for n in range(49)]
    pairs = [(n, n + 1) for n in range(100, 1100, 2)]
    with recorded_writes() as written_dfs:
        components_df = connected_components(
            make_df(spark, "src int, dst int", chain + pairs)
        )
    assert partition(components_df) == [list(range(50)), *map(list, pairs)]
    _, _, *later_level_counts, _ = (df.count() for df in written_dfs)
    assert len(later_level_counts) > 2 and max(later_level_counts) < 100


def test_page_rank_handles_cycles_disconnected_components_and_dangling_nodes(spark):
    weights = {(1, 2): 1, (2, 1): 1, (3, 4): 5, (3, 5): 1, (4, 3): 2, (6, 3): 1}
    ranks_df = page_rank(
        make_df(
            spark, EDGE_SCHEMA, [(*edge, weight) for edge, weight in weights.items()]
        )
    )
    assert dict(values(ranks_df)) == pytest.approx(solve_page_rank(weights), rel=1e-8)


def test_station_flow_rank(spark, odd_dir, cleaned):
    expected = solve_page_rank(
        count_one_way_routes(r for r in cleaned if r["member_casual"] == "casual")
    )
    actual = dict(values(network.station_flow_rank(spark, odd_dir)))
    assert actual == pytest.approx(expected, rel=1e-8)


def test_shortest_paths_has_no_hop_limit_and_breaks_ties_by_fewest_hops(spark):
    edges = [(n, n + 1, 1) for n in range(12)] + [(0, 12, 99), (0, 2, 2), (77, 0, 1)]
    paths_df = shortest_paths(
        make_df(spark, EDGE_SCHEMA, edges), make_df(spark, "node int", [(0,)])
    )
    assert values(paths_df) == [(0, 0, 0), (1, 1, 1)] + [
        (n, n, n - 1) for n in range(2, 13)
    ]


def test_travel_times_from_hub(spark, odd_dir, cleaned):
    durations_by_route = defaultdict(list)
    for ride in cleaned:
        durations_by_route[ride[ORIGIN], ride[DESTINATION]].append(ride[MINUTES])
    hub = run_reference_sql(odd_dir, "top_start_stations")[ORIGIN][0].as_py()
    visited, queue = {}, [(Decimal(0), 0, hub)]
    while queue:
        minutes, hops, station = heapq.heappop(queue)
        if station in visited:
            continue
        visited[station] = (station, minutes, hops)
        for (origin, destination), durations in durations_by_route.items():
            if origin == station and len(durations) >= 2:
                median = sorted(durations)[(len(durations) - 1) // 2]
                heapq.heappush(queue, (minutes + median, hops + 1, destination))
    assert len(visited) > 3
    assert values(network.travel_times_from_hub(spark, odd_dir)) == sorted(
        visited.values()
    )


def test_communities_separate_cliques_connected_by_a_bridge(spark):
    cliques = [list(range(start, start + 5)) for start in (0, 5, 10)]
    edges = [(a, b, 3) for clique in cliques for a, b in combinations(clique, 2)] + [
        (0, 5, 1)
    ]
    assert (
        partition(modularity_communities(make_df(spark, EDGE_SCHEMA, edges))) == cliques
    )


def test_station_communities_are_connected_converged_and_deterministic(
    spark, odd_dir, cleaned
):
    actual = values(network.station_communities(spark, odd_dir))
    community = {station: label for station, _, label in actual}
    route_counts = count_one_way_routes(cleaned)
    total_rides = route_counts.total()
    degrees = Counter()
    volume = Counter()
    pair_weights = Counter()
    for route, count in route_counts.items():
        pair_weights[frozenset(map(community.get, route))] += count
        for station in route:
            degrees[station] += count
            volume[community[station]] += count / (2 * total_rides)
    assert {station: count for station, count, _ in actual} == degrees
    assert all(
        community[label] == label <= station for station, label in community.items()
    )

    internal_weight = sum(
        count for labels, count in pair_weights.items() if len(labels) == 1
    )
    assert (
        internal_weight / total_rides - sum(share**2 for share in volume.values()) > 0.5
    )
    for (a, b), count in (
        (labels, n) for labels, n in pair_weights.items() if len(labels) == 2
    ):
        assert count / total_rides - 2 * volume[a] * volume[b] <= 1e-12

    internal_edges = [
        set(route)
        for route in route_counts
        if community[route[0]] == community[route[1]]
    ]
    visited = set(volume)
    while (
        frontier := {
            station for edge in internal_edges if edge & visited for station in edge
        }
        - visited
    ):
        visited |= frontier
    assert visited == set(community)
    assert (
        values(
            network.detect_station_communities(
                load_cleaned(spark, odd_dir).repartition(5)
            )
        )
        == actual
    )
