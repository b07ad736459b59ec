from __future__ import annotations

import random
from collections import Counter
from itertools import pairwise, permutations

import numpy as np
import pytest

from bankmart.operators import graphs
from bankmart.sources import files
from bankmart.sources.scratch import scratch_scope
from tests.helpers import to_multiset, make_df, get_executed_plan

EDGES_SCHEMA = "source long, target long, time int"


def generate_random_edges(num_nodes: int, num_edges: int) -> list[tuple]:
    """Generate skewed random edges, with hub node 0 making up about a third of the endpoints."""
    rng = random.Random(11)
    endpoints = [0] * (num_nodes // 2) + list(range(num_nodes))
    return [
        (rng.choice(endpoints), rng.choice(endpoints), rng.randint(1, 3))
        for _ in range(num_edges)
    ]


def test_connected_components_of_long_chains_and_star_graph(spark):
    ordered_chain = list(range(100))
    shuffled_chain = random.Random(1).sample(range(100, 400), 300)
    spokes = list(range(400, 500))
    edges = [
        *pairwise(ordered_chain),
        *pairwise(shuffled_chain),
        *((spoke, 499) for spoke in spokes),
        (900, 900),
    ]
    expected = [
        (node, min(component))
        for component in (ordered_chain, shuffled_chain, spokes)
        for node in component
    ]
    assert to_multiset(
        graphs.connected_components(make_df(spark, EDGES_SCHEMA, edges))
    ) == to_multiset(expected)


def test_page_rank_matches_matrix_reference_when_hub_is_salted(spark, monkeypatch):
    monkeypatch.setattr(graphs, "EDGES_PER_LANE", 3)
    edges = [*generate_random_edges(40, 90), *((node, node, 1) for node in range(40))]
    weights = np.zeros((40, 40))
    for source, target, _ in edges:
        weights[source, target] += source != target
    weights[weights.sum(axis=1) == 0] = 1
    scores = np.full(40, 1 / 40)
    for _ in range(7):
        scores = 0.15 / 40 + 0.85 * scores @ (
            weights / weights.sum(axis=1, keepdims=True)
        )
    actual = dict(
        graphs.page_rank(make_df(spark, EDGES_SCHEMA, edges), 7, 0.85).collect()
    )
    assert actual == pytest.approx(dict(enumerate(scores)), rel=1e-12)


@pytest.mark.parametrize("plain_steps", [0, graphs.STEPS_BEFORE_SHORTCUTS])
def test_earliest_arrivals_follow_only_time_respecting_paths(
    spark, monkeypatch, plain_steps
):
    monkeypatch.setattr(graphs, "STEPS_BEFORE_SHORTCUTS", plain_steps)
    edges = generate_random_edges(60, 150)
    arrival_times = {7: 2, 8: 1}
    origins_df = make_df(spark, "node long, time int", arrival_times.items())
    for _ in range(60):
        for source, target, time in edges:
            if arrival_times.get(source, 9) <= time < arrival_times.get(target, 9):
                arrival_times[target] = time
    assert len(arrival_times) > 20
    assert (
        dict(
            graphs.compute_earliest_arrivals(
                make_df(spark, EDGES_SCHEMA, edges), origins_df
            ).collect()
        )
        == arrival_times
    )


def test_earliest_arrivals_traverse_long_path_until_out_of_order_edge(spark):
    edges = [
        (node, node + 1, 0 if node == 3000 else node // 100) for node in range(4000)
    ]
    arrivals_df = graphs.compute_earliest_arrivals(
        make_df(spark, EDGES_SCHEMA, edges),
        make_df(spark, "node long, time int", [(50, 0)]),
    )
    assert dict(arrivals_df.collect()) == {
        node: (node - 1) // 100 for node in range(50, 3001)
    }


def test_directed_triangles_match_brute_force(spark):
    edges = generate_random_edges(12, 300)
    weights = Counter(edges)
    expected = [
        (time, a, b, c, weights[a, b, time] + weights[b, c, time] + weights[c, a, time])
        for time in (1, 2, 3)
        for a, b, c in permutations(range(12), 3)
        if a < min(b, c)
        and weights[a, b, time]
        and weights[b, c, time]
        and weights[c, a, time]
    ]
    actual = graphs.find_directed_triangles(
        make_df(spark, EDGES_SCHEMA, edges), ["time"]
    ).collect()
    assert to_multiset(
        (time, *min((a, b, c), (b, c, a), (c, a, b)), n) for time, a, b, c, n in actual
    ) == to_multiset(expected)


def test_iterative_algorithms_clean_up_intermediate_results(spark, without_broadcasts):
    edges_df = make_df(
        spark, EDGES_SCHEMA, [(node, node + 1, node) for node in range(4)]
    )
    with scratch_scope(spark) as scratch:
        assert (
            graphs.compute_earliest_arrivals(
                edges_df, make_df(spark, "node long, time int", [(0, 0)])
            ).count()
            == 5
        )
        assert graphs.connected_components(edges_df).count() == 5
        assert len(files.matching(spark, f"{scratch.path}/*")) == 2


def test_triangle_search_builds_paths_with_single_join(spark, without_broadcasts):
    triangles_df = graphs.find_directed_triangles(
        make_df(spark, EDGES_SCHEMA, [(1, 2, 0), (2, 3, 0), (3, 1, 0)]), ["time"]
    )
    assert get_executed_plan(triangles_df).count("Join") == 1
    assert to_multiset(triangles_df) == to_multiset([(0, 1, 2, 3, 3)])
