import random
from itertools import combinations, pairwise

import numpy as np
import pytest

from forgelake.operators import graphs
from forgelake.operators.graphs import (
    connected_components,
    modularity_communities,
    page_rank,
)
from forgelake.sources.tables import create_local_df
from tests.support.compare import collect_by_key
from tests.support.graphs import brute_force_components, compute_modularity

WEIGHTED_EDGE_SCHEMA = "src long, dst long, weight double"


def test_connected_components_match_brute_force_on_path_star_and_random_graphs(spark):
    rng = random.Random(1)
    path_edges = list(pairwise(range(300)))
    star_edges = [(1500, leaf) for leaf in range(1000, 1100)]
    random_edges = [tuple(rng.sample(range(2000, 2200), 2)) for _ in range(110)]
    edges = path_edges + star_edges + star_edges + random_edges
    edges_df = create_local_df(
        spark, [*edges, (5, 5), (-1, -1), (None, 7)], "src long, dst long"
    )
    assert collect_by_key(
        connected_components(edges_df), "node", "component"
    ) == brute_force_components(edges)


def test_page_rank_matches_power_iteration(spark):
    edges = [(0, 1, 3.0), (0, 2, 1.0), (0, 3, 2.0), (2, 3, 5.0), (4, 5, 1.0)]
    adjacency = np.zeros((6, 6))
    for a, b, weight in edges:
        adjacency[a, b] = adjacency[b, a] = weight
    scores = np.full(6, 1 / 6)
    for _ in range(7):
        scores = 0.2 / 6 + 0.8 * adjacency @ (scores / adjacency.sum(axis=0))

    scores_df = page_rank(
        create_local_df(spark, edges, WEIGHTED_EDGE_SCHEMA), iterations=7, damping=0.8
    )
    assert collect_by_key(scores_df, "node", "score") == pytest.approx(
        dict(enumerate(scores))
    )


def test_ring_of_cliques_yields_one_community_per_clique(spark):
    starts = range(0, 20, 5)
    clique_edges = [
        (a, b, 1.0)
        for start in starts
        for a, b in combinations(range(start, start + 5), 2)
    ]
    ring_edges = [(start + 4, (start + 5) % 20, 0.2) for start in starts]
    communities_df = modularity_communities(
        create_local_df(spark, clique_edges + ring_edges, WEIGHTED_EDGE_SCHEMA)
    )
    assert collect_by_key(communities_df, "node", "community", "community_size") == {
        node: (node - node % 5, 5) for node in range(20)
    }


def test_path_graph_reaches_high_modularity_in_logarithmic_steps(spark, monkeypatch):
    original_best_merges = graphs._best_merges
    steps = []

    def spy_best_merges(edges_df, total_weight, step):
        steps.append(step)
        return original_best_merges(edges_df, total_weight, step)

    monkeypatch.setattr(graphs, "_best_merges", spy_best_merges)
    edge_weights = dict.fromkeys(pairwise(range(5000)), 1.0)
    edges_df = create_local_df(
        spark, [(*edge, 1.0) for edge in edge_weights], WEIGHTED_EDGE_SCHEMA
    )
    community_ids = collect_by_key(
        modularity_communities(edges_df), "node", "community"
    )
    assert compute_modularity(edge_weights, community_ids) > 0.95
    assert len(steps) <= 2 * np.log2(5000)
    assert all(community_ids[b] in (community_ids[a], b) for a, b in edge_weights)
