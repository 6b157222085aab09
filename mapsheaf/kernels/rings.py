"""Winding order and nesting of polygon rings."""

from __future__ import annotations

from dataclasses import replace
from fractions import Fraction

import numpy as np

from mapsheaf.kernels import ragged
from mapsheaf.kernels.shapes import Shapes

_ROUNDING_TOLERANCE = 2 * np.finfo(np.float64).eps


def cross(a: np.ndarray, b: np.ndarray) -> np.ndarray:
    """Return the element-wise cross product of two arrays of 2D vectors."""
    return a.real * b.imag - a.imag * b.real


def side(start: np.ndarray, end: np.ndarray, point: np.ndarray) -> np.ndarray:
    """Return each point's orientation relative to its line: 1 if left, -1 if right and 0 if collinear.

    The result is exact: the rare cases that are ambiguous in double precision fall back to rational arithmetic.
    """
    direction, to_point = end - start, point - start
    det_left = direction.real * to_point.imag
    det_right = direction.imag * to_point.real
    orientations = np.sign(det_left - det_right)
    ambiguous = np.flatnonzero(
        (
            np.abs(det_left - det_right)
            < _ROUNDING_TOLERANCE * np.abs(det_left + det_right)
        )
        & (point != end)
    )
    for i in ambiguous[
        ~(
            _is_exact_difference(start[ambiguous], end[ambiguous])
            & _is_exact_difference(start[ambiguous], point[ambiguous])
        )
    ]:
        (x1, y1), (x2, y2), (x, y) = map(exact, (start[i], end[i], point[i]))
        det = (x2 - x1) * (y - y1) - (y2 - y1) * (x - x1)
        orientations[i] = (det > 0) - (det < 0)
    return orientations


def exact(point: complex) -> tuple[Fraction, Fraction]:
    return Fraction(point.real), Fraction(point.imag)


def next_vertices(shapes: Shapes) -> np.ndarray:
    """Return the successor of each vertex, wrapping from a ring's last vertex to its first."""
    next_idx = np.arange(1, len(shapes.points) + 1)
    non_empty = shapes.sizes > 0
    starts = shapes.starts[non_empty]
    next_idx[starts + shapes.sizes[non_empty] - 1] = starts
    return shapes.points[next_idx]


def signed_areas(shapes: Shapes) -> np.ndarray:
    """Return the signed area of each ring, positive for counter-clockwise rings."""
    ring_idx = ragged.owners(shapes.sizes)
    local_points = shapes.points - shapes.points[shapes.starts[ring_idx]]
    return (
        np.bincount(
            ring_idx[:-1], cross(local_points[:-1], local_points[1:]), len(shapes.sizes)
        )
        / 2
    )


def orient_rings(shapes: Shapes) -> Shapes:
    """Reverse counter-clockwise shells and clockwise holes."""
    areas = signed_areas(shapes)
    needs_reversal = np.where(shapes.holes, areas < 0, areas > 0)
    starts = shapes.starts[needs_reversal]
    sizes = shapes.sizes[needs_reversal]
    vertex_idx = np.arange(len(shapes.points))
    vertex_idx[ragged.concat_ranges(starts, sizes)] = ragged.concat_ranges(
        starts + sizes - 1, sizes, -1
    )
    return shapes.with_vertices(vertex_idx, shapes.sizes)


def encloses(shapes: Shapes, outer: np.ndarray, inner: np.ndarray) -> np.ndarray:
    """Check, for each pair of rings, whether all vertices of ``inner`` are inside or on the boundary of ``outer``."""
    pair_idx = ragged.owners(shapes.sizes[inner])
    inner_points = shapes.with_paths(inner).points
    unique_outer, pair_to_ring = np.unique(outer, return_inverse=True)
    outer_rings = shapes.with_paths(unique_outer)
    starts = outer_rings.points
    ends = next_vertices(outer_rings)
    y_min = np.minimum(starts.imag, ends.imag)
    y_max = np.maximum(starts.imag, ends.imag)

    crossings = np.zeros(len(inner_points), np.int64)
    on_boundary = np.zeros(len(inner_points), bool)
    candidates = ragged.interval_join(
        ragged.owners(outer_rings.sizes),
        y_min,
        y_max,
        pair_to_ring[pair_idx],
        inner_points.imag,
    )
    for edge_idx, point_idx in candidates:
        start = starts[edge_idx]
        end = ends[edge_idx]
        point = inner_points[point_idx]
        orientation = side(start, end, point)
        on_boundary[
            point_idx[
                (orientation == 0)
                & ((point.real - start.real) * (point.real - end.real) <= 0)
            ]
        ] = True
        np.add.at(
            crossings,
            point_idx[
                (point.imag < y_max[edge_idx])
                & (orientation * (end.imag - start.imag) > 0)
            ],
            1,
        )
    outside = ~on_boundary & (crossings % 2 == 0)
    return np.bincount(pair_idx[outside], minlength=len(inner)) == 0


def rings_to_polygons(shapes: Shapes, larger_shells_only: bool = False) -> Shapes:
    """Assemble ungrouped rings into polygons.

    A counter-clockwise ring becomes a hole of the smallest enclosing shell in the same row, or a separate
    polygon if there is none. The order of the shells, and of the holes within each shell, is preserved.
    """
    areas = signed_areas(shapes)
    holes = np.flatnonzero(areas > 0)
    shells = np.flatnonzero(~(areas > 0))
    if not len(holes):
        return shapes
    x_min, x_max = ragged.min_max_per_list(shapes.points.real, shapes.sizes)
    y_min, y_max = ragged.min_max_per_list(shapes.points.imag, shapes.sizes)

    parent = np.arange(len(areas))
    for shell, hole in ragged.interval_join(
        shapes.rows[shells],
        x_min[shells],
        x_max[shells],
        shapes.rows[holes],
        x_min[holes],
    ):
        shell, hole = shells[shell], holes[hole]
        contained = (
            (x_max[hole] <= x_max[shell])
            & (y_min[hole] >= y_min[shell])
            & (y_max[hole] <= y_max[shell])
        )
        if larger_shells_only:
            contained &= -areas[shell] >= areas[hole]
        contained[contained] = encloses(shapes, shell[contained], hole[contained])
        for outer, inner in zip(shell[contained].tolist(), hole[contained].tolist()):
            if parent[inner] == inner or -areas[outer] < -areas[parent[inner]]:
                parent[inner] = outer
    is_hole = parent != np.arange(len(areas))
    return replace(shapes, holes=is_hole).with_paths(np.lexsort((is_hole, parent)))


def _is_exact_difference(start: np.ndarray, end: np.ndarray) -> np.ndarray:
    """Check that ``end - start`` is exact and fits in single precision, so products of such values are exact too."""
    delta = end - start
    return (
        (start + delta == end)
        & (end - delta == start)
        & (delta.astype(np.complex64) == delta)
    )
