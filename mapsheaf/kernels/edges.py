"""Noding, boundary extraction and polygonization for unordered polygon edges.

Each edge has a group id and only interacts with edges in the same group, so a whole batch of
features can be processed with a few vectorized operations.
"""

from __future__ import annotations

from bisect import bisect
from collections.abc import Callable, Iterator
from fractions import Fraction
from typing import NamedTuple

import numpy as np

from mapsheaf.kernels import ragged
from mapsheaf.kernels.rings import (
    exact,
    rings_to_polygons,
    next_vertices,
    side,
    signed_areas,
)
from mapsheaf.kernels.shapes import Shapes

_PASSES_BEFORE_SNAPPING = 3
_MAX_NODING_PASSES = 40


class Edges(NamedTuple):
    """Directed edges from ``start`` to ``end``. ``weight`` is the multiplicity, negative for the reverse direction."""

    group: np.ndarray
    start: np.ndarray
    end: np.ndarray
    weight: np.ndarray

    def take(self, index: np.ndarray) -> Edges:
        return Edges(*(array[index] for array in self))

    def turned(self, mask: np.ndarray) -> Edges:
        """Return equivalent edges, with endpoints swapped and weights negated where ``mask`` is true."""
        start = np.where(mask, self.end, self.start)
        end = np.where(mask, self.start, self.end)
        return Edges(self.group, start, end, np.where(mask, -self.weight, self.weight))

    def rightward(self) -> Edges:
        """Drop zero-length edges and orient the rest so that ``start`` precedes ``end`` in (x, y) order."""
        return self.turned(self.end < self.start).take(self.start != self.end)


def extract_ring_edges(shapes: Shapes) -> Edges:
    """Return the edges of all rings, grouped by row."""
    groups = np.repeat(shapes.rows, shapes.sizes)
    return Edges(
        groups, shapes.points, next_vertices(shapes), np.ones(len(groups), np.int64)
    ).rightward()


def groups_with_crossings(edges: Edges, n_groups: int) -> np.ndarray:
    """Flag the groups in which two edges cross at a single point interior to both. Edges must be oriented rightward."""
    has_crossing = np.zeros(n_groups, bool)
    for first, _, orientations in _candidate_pairs(edges):
        has_crossing[edges.group[first[_is_proper_crossing(orientations)]]] = True
    return has_crossing


def even_odd_boundary(shapes: Shapes) -> Edges:
    """Return the boundary of the region enclosed by each row's rings under the even-odd fill rule."""
    return extract_boundary(
        node(extract_ring_edges(shapes)), lambda winding: winding % 2 == 1
    )


def node(edges: Edges, x_bounds: np.ndarray | None = None) -> Edges:
    """Split edges until they intersect only at endpoints, and merge duplicates by summing their weights.

    ``x_bounds`` clips each group to a half-open strip [x_min, x_max). New vertices are correctly
    rounded, so the same point gets identical coordinates wherever it is computed. Rounding can
    introduce new crossings, which later passes split. Vertices that keep causing crossings are
    snapped by a few units in the last place (ULPs) until they merge.
    """
    edges = _merge_duplicate_edges(edges)
    noded = []
    for attempt in range(_MAX_NODING_PASSES):
        splits = [
            (np.empty(0, np.int64), np.empty(0, complex)),
            *_find_intersections(edges),
        ]
        if x_bounds is not None and attempt == 0:
            splits += [
                _strip_boundary_crossings(edges, bound[edges.group])
                for bound in x_bounds.T
            ]
        index, points = map(np.concatenate, zip(*splits))
        changed_groups = np.unique(edges.group[index])
        if len(index):
            affected_vertices = np.concatenate(
                (points, edges.start[index], edges.end[index])
            )
            edges = _split_edges(edges, index, points)
            if attempt >= _PASSES_BEFORE_SNAPPING:
                edges = _snap_vertices(edges, affected_vertices, attempt, x_bounds)
            edges = _merge_duplicate_edges(edges)
        if x_bounds is not None:
            left, right = x_bounds[edges.group].T
            edges = edges.take((edges.start.real >= left) & (edges.start.real < right))
        is_pending = np.isin(edges.group, changed_groups)
        noded.append(edges.take(~is_pending))
        edges = edges.take(is_pending)
        if not len(edges.group):
            return Edges(*map(np.concatenate, zip(*noded)))
    raise ArithmeticError(
        f"The edges near {edges.start[0]} are too close together to be told apart"
    )


def extract_boundary(
    edges: Edges, is_inside: Callable[[np.ndarray], np.ndarray]
) -> Edges:
    """Select the noded edges that separate interior from exterior, oriented with the interior on their right.

    ``is_inside`` is the fill rule: it classifies a point by its winding number, counting clockwise as positive.
    """
    winding_below = np.zeros(len(edges.group), np.int64)
    for other, edge in _x_overlap_pairs(edges):
        start = edges.start[edge]
        other_start = edges.start[other]
        other_end = edges.end[other]
        test_point = np.where(start == other_start, edges.end[edge], start)
        is_below = (
            (other_start <= start)
            & (start < other_end)
            & (side(other_start, other_end, test_point) > 0)
        )
        np.subtract.at(winding_below, edge[is_below], edges.weight[other[is_below]])
    inside_below = is_inside(winding_below)
    inside_above = is_inside(winding_below - edges.weight)
    oriented = edges.turned(inside_above)._replace(weight=np.ones_like(edges.weight))
    return oriented.take(inside_below != inside_above)


def polygons(boundary: Edges, n_groups: int) -> Shapes:
    """Assemble boundary edges into simple rings and nest them into polygons, returning one row per group."""
    rings = list(_simple_cycles(*_find_successors(boundary)))
    ring_edges = np.array(
        [edge for ring in rings for edge in (*ring, ring[0])], np.int64
    )
    sizes = np.array([len(ring) + 1 for ring in rings], np.int64)
    rows = boundary.group[ring_edges[ragged.offsets(sizes)[:-1]]]
    ring_shapes = Shapes(
        boundary.start[ring_edges],
        sizes,
        rows,
        np.zeros(len(rows), bool),
        np.zeros(n_groups, bool),
    )
    nondegenerate = np.flatnonzero(signed_areas(ring_shapes))
    ring_shapes.present[rows[nondegenerate]] = True
    return rings_to_polygons(
        ring_shapes.with_paths(
            nondegenerate[np.argsort(rows[nondegenerate], kind="stable")]
        ),
        larger_shells_only=True,
    )


def decompose_into_trapezoids(boundary: Edges) -> dict[str, np.ndarray]:
    """Decompose the region inside a boundary into trapezoids with vertical sides, roughly one per edge."""
    edges = boundary.rightward()
    edges = edges.take(edges.start.real < edges.end.real)
    start_x, end_x = edges.start.real, edges.end.real

    def y_at(edge: np.ndarray, x: np.ndarray) -> np.ndarray:
        start = edges.start[edge]
        delta = edges.end[edge] - edges.start[edge]
        return start.imag + delta.imag * ((x - start.real) / delta.real)

    # Within a slab between consecutive vertex x values, edges are ordered vertically and form bottom/top pairs.
    endpoint_keys = ragged.to_complex(
        np.tile(edges.group, 2), np.concatenate((start_x, end_x))
    )
    slab_bounds, bound_index = np.unique(endpoint_keys, return_inverse=True)
    first, last = np.split(bound_index, 2)

    def decompose_slabs(low: int, high: int) -> tuple[np.ndarray, ...]:
        first_slab = np.clip(first, low, high)
        counts = np.clip(last, low, high) - first_slab
        edge = ragged.owners(counts)
        slab = ragged.concat_ranges(first_slab, counts)
        y_order = np.lexsort(
            (
                y_at(edge, slab_bounds.imag[slab])
                + y_at(edge, slab_bounds.imag[slab + 1]),
                slab,
            )
        )
        bottom = edge[y_order[::2]]
        top = edge[y_order[1::2]]
        slab = slab[y_order[::2]]
        # Merge adjacent slabs with the same bottom and top edges into one trapezoid.
        order = np.lexsort((slab, bottom))
        bottom = bottom[order]
        top = top[order]
        slab = slab[order]
        is_start = ragged.run_start_mask(bottom, top, slab - np.arange(len(slab)))
        return (
            bottom[is_start],
            top[is_start],
            slab_bounds.imag[slab[is_start]],
            slab_bounds.imag[slab[np.roll(is_start, -1)] + 1],
        )

    edges_per_slab = np.cumsum(
        np.bincount(first, minlength=len(slab_bounds))
        - np.bincount(last, minlength=len(slab_bounds))
    )
    chunks = [
        decompose_slabs(*slab_range)
        for slab_range in ragged.bounded_slices(edges_per_slab) or [(0, 0)]
    ]
    bottom, top, x_min, x_max = map(np.concatenate, zip(*chunks))
    return {
        "group": edges.group[bottom],
        "x_min": x_min,
        "x_max": x_max,
        "bottom_left": y_at(bottom, x_min),
        "bottom_right": y_at(bottom, x_max),
        "top_left": y_at(top, x_min),
        "top_right": y_at(top, x_max),
    }


def _x_overlap_pairs(edges: Edges) -> Iterator[tuple[np.ndarray, np.ndarray]]:
    """Yield edge pairs in which the x range of the first edge contains the start x of the second."""
    return ragged.interval_join(
        edges.group, edges.start.real, edges.end.real, edges.group, edges.start.real
    )


def _candidate_pairs(
    edges: Edges,
) -> Iterator[tuple[np.ndarray, np.ndarray, list[np.ndarray]]]:
    """Yield edge pairs whose bounding boxes intersect, with each endpoint's orientation relative to the other edge."""
    start, end = edges.start, edges.end
    y_min = np.minimum(start.imag, end.imag)
    y_max = np.maximum(start.imag, end.imag)
    for first, second in _x_overlap_pairs(edges):
        is_unique_pair = (start.real[first] < start.real[second]) | (first < second)
        is_candidate = (
            is_unique_pair
            & (y_min[first] <= y_max[second])
            & (y_min[second] <= y_max[first])
        )
        first, second = first[is_candidate], second[is_candidate]
        yield first, second, [
            side(start[edge], end[edge], point)
            for edge, point in _edge_endpoint_pairs(edges, first, second)
        ]


def _edge_endpoint_pairs(
    edges: Edges, first: np.ndarray, second: np.ndarray
) -> list[tuple[np.ndarray, np.ndarray]]:
    pairs = (first, second), (second, first)
    return [
        (edge, endpoints[other])
        for edge, other in pairs
        for endpoints in (edges.start, edges.end)
    ]


def _is_proper_crossing(orientations: list[np.ndarray]) -> np.ndarray:
    return (orientations[0] * orientations[1] < 0) & (
        orientations[2] * orientations[3] < 0
    )


def _find_intersections(edges: Edges) -> Iterator[tuple[np.ndarray, np.ndarray]]:
    """Yield (edge indices, points) wherever an edge is crossed by another or has another's endpoint in its interior."""
    for first, second, orientations in _candidate_pairs(edges):
        for (edge, point), orientation in zip(
            _edge_endpoint_pairs(edges, first, second), orientations
        ):
            touches = (
                (orientation == 0)
                & (edges.start[edge] < point)
                & (point < edges.end[edge])
            )
            yield edge[touches], point[touches]
        crosses = _is_proper_crossing(orientations)
        first, second = first[crosses], second[crosses]
        segment_pairs = zip(
            edges.start[first], edges.end[first], edges.start[second], edges.end[second]
        )
        points = np.array(
            [_exact_intersection(*endpoints) for endpoints in segment_pairs], complex
        )
        yield first, points
        yield second, points


def _strip_boundary_crossings(
    edges: Edges, boundary_x: np.ndarray
) -> tuple[np.ndarray, np.ndarray]:
    index = np.flatnonzero(
        (edges.start.real < boundary_x) & (boundary_x < edges.end.real)
    )
    crossings = zip(edges.start[index], edges.end[index], boundary_x[index])
    return index, np.array(
        [_exact_intersection(start, end, x, x + 1j) for start, end, x in crossings],
        complex,
    )


def _exact_intersection(*endpoints: complex) -> complex:
    """Intersect the line through the first two points with the line through the last two, using exact arithmetic."""
    (x1, y1), (x2, y2), (x3, y3), (x4, y4) = map(exact, endpoints)
    t = ((x3 - x1) * (y4 - y3) - (y3 - y1) * (x4 - x3)) / (
        (x2 - x1) * (y4 - y3) - (y2 - y1) * (x4 - x3)
    )
    return complex(x1 + t * (x2 - x1), y1 + t * (y2 - y1))


def _split_edges(edges: Edges, index: np.ndarray, points: np.ndarray) -> Edges:
    all_edges = np.arange(len(edges.group))
    parent = np.concatenate((all_edges, index, all_edges))
    vertices = np.concatenate((edges.start, points, edges.end))
    # Rounding preserves order, so along an edge x is non-decreasing and y is monotonic.
    y_direction = np.sign(edges.end.imag - edges.start.imag)[parent]
    order = np.lexsort((vertices.imag * y_direction, vertices.real, parent))
    parent, vertices = parent[order], vertices[order]
    starts = np.flatnonzero(parent[:-1] == parent[1:])
    return Edges(
        edges.group[parent[starts]],
        vertices[starts],
        vertices[starts + 1],
        edges.weight[parent[starts]],
    )


def _snap_vertices(
    edges: Edges, vertices: np.ndarray, bits: int, x_bounds: np.ndarray | None
) -> Edges:
    """Round off the lowest ``bits`` bits of ``vertices``, without moving any onto, off or across a strip boundary."""

    def snap(points: np.ndarray) -> np.ndarray:
        step = (
            np.spacing(np.maximum(np.abs(points), np.abs(vertices).mean() * 2.0**-20))
            * 2**bits
        )
        snapped = np.rint(points / step) * step
        should_snap = np.isin(points, vertices)
        if x_bounds is not None:
            left, right = x_bounds[edges.group].T
            should_snap &= (left < points.real - step) & (points.real + step < right)
        return np.where(should_snap, snapped, points)

    return edges._replace(start=snap(edges.start), end=snap(edges.end))


def _merge_duplicate_edges(edges: Edges) -> Edges:
    edges = edges.rightward()
    edges = edges.take(np.lexsort((edges.end, edges.start, edges.group)))
    run_starts = np.flatnonzero(
        ragged.run_start_mask(edges.group, edges.start, edges.end)
    )
    merged = edges.take(run_starts)._replace(
        weight=np.add.reduceat(edges.weight, run_starts)
    )
    return merged.take(merged.weight != 0)


def _find_successors(boundary: Edges) -> tuple[list[int], list[int]]:
    """Return each edge's successor (the sharpest right turn at its end) and the id of its start vertex."""
    outgoing = np.lexsort((boundary.start, boundary.group))
    incoming = np.lexsort((boundary.end, boundary.group))
    if not np.array_equal(boundary.start[outgoing], boundary.end[incoming]):
        raise ArithmeticError("An outline doesn't close")
    is_new_vertex = ragged.run_start_mask(
        boundary.group[outgoing], boundary.start[outgoing]
    )
    successors, vertex_ids = np.empty((2, len(outgoing)), np.int64)
    successors[incoming], vertex_ids[outgoing] = outgoing, np.cumsum(is_new_vertex)

    offsets = np.flatnonzero(is_new_vertex)
    degrees = np.diff(offsets, append=len(outgoing))
    for offset, degree in zip(offsets[degrees > 1], degrees[degrees > 1]):
        in_edges, out_edges = (
            incoming[offset : offset + degree],
            outgoing[offset : offset + degree],
        )
        by_angle = sorted(
            (_pseudo_angle(boundary.start[edge], boundary.end[edge]), edge)
            for edge in out_edges
        )
        for edge in in_edges:
            successors[edge] = by_angle[
                bisect(
                    by_angle, (_pseudo_angle(boundary.end[edge], boundary.start[edge]),)
                )
                % degree
            ][1]
    return successors.tolist(), vertex_ids.tolist()


def _pseudo_angle(origin: complex, target: complex) -> Fraction:
    """Return an exact sort key that increases with the counter-clockwise angle from the positive x axis."""
    dx, dy = (end - start for start, end in zip(exact(origin), exact(target)))
    normalized_dx = dx / (abs(dx) + abs(dy))
    return 1 - normalized_dx if dy >= 0 else 3 + normalized_dx


def _simple_cycles(successors: list[int], vertex_ids: list[int]) -> Iterator[list[int]]:
    """Traverse edges by successor, yielding a ring whenever the traversal revisits a vertex on the current path."""
    visited = [False] * len(successors)
    for edge in range(len(successors)):
        path, path_index = [], {}
        while not visited[edge]:
            visited[edge] = True
            path_index[vertex_ids[edge]] = len(path)
            path.append(edge)
            edge = successors[edge]
            if vertex_ids[edge] in path_index:
                ring = path[path_index[vertex_ids[edge]] :]
                del path[-len(ring) :]
                for ring_edge in ring:
                    del path_index[vertex_ids[ring_edge]]
                yield ring
