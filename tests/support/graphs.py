"""Naive reference implementations of the set and graph algorithms."""

from collections import Counter
from itertools import combinations


def brute_force_overlaps(sets):
    """Map each ascending pair of set IDs to its intersection size and Jaccard similarity."""
    return {
        (a, b): (
            len(sets[a] & sets[b]),
            len(sets[a] & sets[b]) / len(sets[a] | sets[b]),
        )
        for a, b in combinations(sorted(sets), 2)
    }


def brute_force_components(edges):
    """Map each node in the edge list to the smallest node in its connected component."""
    labels = {node: node for edge in edges for node in edge}
    while unconverged_edges := [(a, b) for a, b in edges if labels[a] != labels[b]]:
        for a, b in unconverged_edges:
            labels[a] = labels[b] = min(labels[a], labels[b])
    return labels


def compute_modularity(edge_weights, communities):
    """Return the weighted modularity of a community assignment.

    Edges are undirected and must each be listed once.
    """
    total_weight = sum(edge_weights.values())
    internal_weight = sum(
        weight
        for (a, b), weight in edge_weights.items()
        if communities[a] == communities[b]
    )
    strengths = Counter()
    for edge, weight in edge_weights.items():
        for node in edge:
            strengths[communities[node]] += weight
    return internal_weight / total_weight - sum(
        (strength / total_weight / 2) ** 2 for strength in strengths.values()
    )
