"""Brute-force reference implementations of graph, clustering and nearest-neighbour algorithms."""

import heapq
import math
from collections import defaultdict

import numpy as np

from tests.support import plane


def components(edges):
    """Map each node to the smallest node in its connected component."""
    neighbours = defaultdict(set)
    for source, target in edges:
        neighbours[source].add(target)
        neighbours[target].add(source)
    roots = {}
    for root in sorted(neighbours):
        stack = [root]
        while stack:
            if (node := stack.pop()) not in roots:
                roots[node] = root
                stack += neighbours[node]
    return roots


def distances(edges, origins):
    outgoing_edges = defaultdict(list)
    for source, target, cost in edges:
        outgoing_edges[source].append((target, cost))
    shortest_distances = {}
    queue = sorted((0.0, origin) for origin in origins)
    while queue:
        distance, node = heapq.heappop(queue)
        if node not in shortest_distances:
            shortest_distances[node] = distance
            for target, cost in outgoing_edges[node]:
                heapq.heappush(queue, (distance + cost, target))
    return shortest_distances


def clusters(points, radius, min_points):
    """Run DBSCAN on points given as {id: (x, y)} and return (id, n_neighbours, is_core, cluster_id) rows."""
    ids = np.array(list(points))
    positions = np.array(list(points.values()))
    neighbours = {
        point_id: ids[((positions - point) ** 2).sum(axis=1) <= radius**2].tolist()
        for point_id, point in points.items()
    }
    core_ids = {
        point_id for point_id in points if len(neighbours[point_id]) >= min_points
    }
    cluster_ids = components(
        (core_id, other_id)
        for core_id in core_ids
        for other_id in neighbours[core_id]
        if other_id in core_ids
    )
    return [
        (
            point_id,
            len(neighbours[point_id]),
            point_id in core_ids,
            min(
                (
                    cluster_ids[other_id]
                    for other_id in neighbours[point_id]
                    if other_id in core_ids
                ),
                default=None,
            ),
        )
        for point_id in points
    ]


def nearest(points, lines, max_distance, tie_tolerance):
    """Return (id, nearest line id, distance) rows for points given as {id: (x, y)} and lines as {id: geometry}."""
    segments = [
        (line_id, *edge)
        for line_id, geometry in lines.items()
        for edge in plane.edges(geometry["lines"])
    ]
    bboxes = np.array([plane.box(segment[1:]) for segment in segments]).reshape(-1, 4).T
    rows = []
    for point_id, (x, y) in points.items():
        search_radius = 1.1 * max_distance
        candidate_indices = np.flatnonzero(
            (bboxes[0] < x + search_radius)
            & (bboxes[2] > x - search_radius)
            & (bboxes[1] < y + search_radius)
            & (bboxes[3] > y - search_radius)
        )
        candidates = [
            (
                math.sqrt(plane.squared_distance((x, y), *segments[i][1:])),
                segments[i][0],
            )
            for i in candidate_indices
        ]
        min_distance = min(candidates, default=(math.inf,))[0]
        nearest_line_id = min(
            (
                line_id
                for distance, line_id in candidates
                if distance <= min_distance + tie_tolerance
            ),
            default=None,
        )
        rows.append(
            (point_id, nearest_line_id, min_distance)
            if min_distance <= max_distance
            else (point_id, None, None)
        )
    return rows
