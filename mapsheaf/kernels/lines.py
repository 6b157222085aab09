"""Vectorized Douglas-Peucker line simplification."""

from __future__ import annotations

import numpy as np

from mapsheaf.kernels import ragged
from mapsheaf.kernels.rings import cross
from mapsheaf.kernels.shapes import Shapes


def simplify_lines(lines: Shapes, tolerance: float) -> Shapes:
    """Keep each line's endpoints and repeatedly split each segment at its farthest vertex beyond ``tolerance``.

    Ties go to the earliest vertex. Each iteration processes the pending segments of all lines together.
    """
    keep = np.zeros(len(lines.points), bool)
    first = lines.starts
    last = lines.starts + lines.sizes - 1
    keep[first] = keep[last] = True
    while (has_interior := last - first > 1).any():
        first = first[has_interior]
        last = last[has_interior]
        counts = last - first - 1
        interior = ragged.concat_ranges(first + 1, counts)
        segment = ragged.owners(counts)
        distances = _squared_distances(
            lines.points[interior],
            lines.points[first[segment]],
            lines.points[last[segment]],
        )
        _, max_distances = ragged.min_max_per_list(distances, counts)
        max_indices = np.flatnonzero(distances == max_distances[segment])
        farthest = interior[max_indices[ragged.run_start_mask(segment[max_indices])]]
        split = max_distances > tolerance**2
        keep[farthest[split]] = True
        first = np.concatenate((first[split], farthest[split]))
        last = np.concatenate((farthest[split], last[split]))
    sizes = np.bincount(ragged.owners(lines.sizes)[keep], minlength=len(lines.sizes))
    return lines.with_vertices(keep, sizes)


def _squared_distances(
    points: np.ndarray, starts: np.ndarray, ends: np.ndarray
) -> np.ndarray:
    def dot(a: np.ndarray, b: np.ndarray) -> np.ndarray:
        return a.real * b.real + a.imag * b.imag

    delta = ends - starts
    from_start = points - starts
    from_end = points - ends
    projection = dot(from_start, delta)
    length_sq = dot(delta, delta)
    perpendicular_sq = cross(delta, from_start) ** 2 / np.where(
        length_sq > 0, length_sq, 1
    )
    return np.select(
        [projection <= 0, projection >= length_sq],
        [dot(from_start, from_start), dot(from_end, from_end)],
        perpendicular_sq,
    )
