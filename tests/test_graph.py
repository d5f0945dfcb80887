"""Test the graph operators against Python references on a graph with a hub, cycles, a long chain and disconnected parts."""

import heapq
import random
from collections import Counter
from itertools import pairwise

import numpy as np
import pytest

from sunward.operators import graph
from sunward.operators.pagerank import pagerank
from sunward.plans import network
from sunward.queries import flights as queries
from sunward.queries.expected import build_expected_sql
from tests.builders import make_df, message, make_raw_df
from tests.comparison import assert_rows, data_dir, connect_duckdb

EDGE_SCHEMA = "src int, dst int, cost double"


@pytest.fixture(scope="module")
def costs():
    rng = random.Random(1)
    pairs = [(rng.choice([0, rng.randrange(25)]), rng.randrange(25)) for _ in range(70)]
    pairs += [*pairwise([0, *range(110, 100, -1)]), (200, 201), (201, 200), (300, 0)]
    return {pair: rng.choice([1.0, 2.0, rng.uniform(1, 30)]) for pair in pairs}


@pytest.fixture
def edges(spark, costs):
    return make_df(spark, EDGE_SCHEMA, [(*pair, cost) for pair, cost in costs.items()])


def breadth_first_search(pairs, start):
    """Map each node reachable from `start`, excluding `start` itself, to (hops, number of shortest paths)."""
    visited, frontier, hops = {}, {start: 1}, 0
    while frontier:
        visited |= {node: (hops, n_paths) for node, n_paths in frontier.items()}
        next_frontier = Counter()
        for src, dst in pairs:
            if src in frontier and dst not in visited:
                next_frontier[dst] += frontier[src]
        frontier, hops = next_frontier, hops + 1
    return {node: result for node, result in visited.items() if node != start}


def assert_cheapest_paths(costs, start, actual):
    min_costs, heap = {}, [(0.0, start)]
    while heap:
        total, node = heapq.heappop(heap)
        if node not in min_costs:
            min_costs[node] = total
            for (src, dst), cost in costs.items():
                if src == node:
                    heapq.heappush(heap, (total + cost, dst))
    assert sorted(node for node, _, _ in actual) == sorted(min_costs.keys() - {start})
    for node, total, path in actual:
        assert (path[0], path[-1]) == (start, node)
        assert (
            total
            == pytest.approx(min_costs[node])
            == sum(costs[edge] for edge in pairwise(path))
        )


def exact_pagerank(weights):
    nodes = sorted({node for pair in weights for node in pair})
    transitions = np.zeros((len(nodes), len(nodes)))
    for (src, dst), weight in weights.items():
        transitions[nodes.index(dst), nodes.index(src)] = weight
    transitions[:, transitions.sum(axis=0) == 0] = 1
    teleport = np.full(len(nodes), 0.15 / len(nodes))
    scores = np.linalg.solve(
        np.eye(len(nodes)) - 0.85 * transitions / transitions.sum(axis=0), teleport
    )
    return pytest.approx(dict(zip(nodes, scores)), rel=1e-8)


def test_fewest_hops(spark, edges, costs):
    expected = [
        (node, *result) for node, result in breadth_first_search(costs, 0).items()
    ]
    assert_rows(graph.fewest_hops(edges, make_df(spark, "node int", [(0,)])), expected)


def test_cheapest_paths(spark, edges, costs):
    assert_cheapest_paths(
        costs,
        0,
        graph.cheapest_paths(edges, make_df(spark, "node int", [(0,)])).collect(),
    )


@pytest.mark.parametrize("search", [graph.fewest_hops, graph.cheapest_paths])
def test_unknown_start_node_returns_no_rows(spark, edges, search):
    assert_rows(search(edges, make_df(spark, "node int", [(None,), (-1,)])), [])


def test_reachable_pairs(edges, costs):
    starts = {src for src, _ in costs}
    expected = [
        (start, node, hops)
        for start in starts
        for node, (hops, _) in breadth_first_search(costs, start).items()
    ]
    assert_rows(graph.find_reachable_pairs(edges.union(edges)), expected)


def test_connected_components(spark, costs):
    shuffled_chain = random.Random(2).sample(range(1000, 1100), 100)
    pairs = [
        *costs,
        *pairwise(shuffled_chain),
        *pairwise(range(2000, 2040)),
        (3000, 3000),
    ]
    undirected_edges = pairs + [(dst, src) for src, dst in pairs]
    expected = [
        (node, min_id)
        for min_id in (0, 200, 1000, 2000)
        for node in breadth_first_search(undirected_edges, min_id)
    ]
    assert_rows(
        graph.connected_components(make_df(spark, "src int, dst int", pairs)), expected
    )


@pytest.mark.parametrize("max_broadcast_bytes", [10**6, 0])
def test_pagerank_converges_to_exact_solution(edges, costs, max_broadcast_bytes):
    scores = pagerank(
        edges.withColumnRenamed("cost", "weight"),
        max_broadcast_bytes=max_broadcast_bytes,
    )
    assert dict(scores.collect()) == exact_pagerank(costs)


def test_pagerank_of_empty_graph_is_empty(spark):
    assert_rows(pagerank(make_df(spark, "src int, dst int, weight double", [])), [])


def test_airport_pagerank_is_weighted_by_distinct_valid_flights(spark):
    flights = [
        (1, "A", "B"),
        (1, "A", "B"),
        (2, "A", "C"),
        (3, "A", "C"),
        (4, "C", "A"),
    ]
    invalid = [(None, "A", "D"), (5, "A", "A"), (6, "A", ""), (7, None, "B")]
    status = make_raw_df(
        spark,
        "flight_status",
        [message(1, flight_id, None, route) for flight_id, *route in flights + invalid],
    )
    assert dict(network.compute_airport_pagerank(status).collect()) == exact_pagerank(
        {("A", "B"): 1, ("A", "C"): 2, ("C", "A"): 1}
    )


def test_lowest_co2_itineraries_on_sample_data(spark):
    input_dir = data_dir("sf0.01")
    conn = connect_duckdb(input_dir)
    legs = {
        (src, dst): co2
        for src, dst, co2, _ in conn.sql(build_expected_sql("legs")).fetchall()
    }
    [(home,)] = conn.sql(build_expected_sql("home_airport")).fetchall()
    actual = queries.lowest_co2_from_home(spark, input_dir).collect()
    assert_cheapest_paths(
        legs,
        home,
        [
            (airport, total, itinerary.split(">"))
            for airport, total, itinerary in actual
        ],
    )
