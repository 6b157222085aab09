"""Connected components and shortest paths within one block of a graph. Node ids are zero-based."""

from __future__ import annotations

import numpy as np

from mapsheaf.kernels import ragged


def component_roots(
    sources: np.ndarray, targets: np.ndarray, n_nodes: int
) -> np.ndarray:
    """Label each node with the smallest node id in its connected component."""
    parent = np.arange(n_nodes)
    while len(sources):
        np.minimum.at(
            parent, np.maximum(sources, targets), np.minimum(sources, targets)
        )
        while not np.array_equal(grandparent := parent[parent], parent):
            parent = grandparent
        is_unmerged = parent[sources] != parent[targets]
        sources = parent[sources[is_unmerged]]
        targets = parent[targets[is_unmerged]]
    return parent


def relax_distances(
    sources: np.ndarray, targets: np.ndarray, costs: np.ndarray, initial: np.ndarray
) -> np.ndarray:
    """Compute shortest distances by relaxing directed arcs from the ``initial`` distances (infinity if unknown)."""
    order = np.argsort(sources, kind="stable")
    sources = sources[order]
    targets = targets[order]
    costs = costs[order]
    out_degrees = np.bincount(sources, minlength=len(initial))
    arc_offsets = ragged.offsets(out_degrees)
    distances = initial.copy()
    frontier = np.flatnonzero(initial < np.inf)
    while len(frontier):
        arcs = ragged.concat_ranges(arc_offsets[frontier], out_degrees[frontier])
        candidate_distances = distances[sources[arcs]] + costs[arcs]
        neighbors = targets[arcs]
        is_shorter = candidate_distances < distances[neighbors]
        np.minimum.at(distances, neighbors[is_shorter], candidate_distances[is_shorter])
        frontier = np.unique(neighbors[is_shorter])
    return distances
