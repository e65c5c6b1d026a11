"""Naive reference implementation of connected components."""

from collections.abc import Iterable, Sequence


def reference_component_ids(n_nodes: int, edges: Iterable[Sequence[int]]) -> list[int]:
    """Return the smallest node ID in each node's connected component."""
    labels = list(range(n_nodes))
    for edge in edges:
        low, high = sorted(labels[node] for node in edge)
        if low != high:
            labels = [low if label == high else label for label in labels]
    return labels
