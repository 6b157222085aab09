"""Clip geometries to a tile and encode them as vector tile drawing commands."""

from __future__ import annotations

from dataclasses import replace

import numpy as np
import pyarrow as pa

from mapsheaf.kernels import ragged
from mapsheaf.kernels.rings import next_vertices, signed_areas
from mapsheaf.kernels.shapes import Shapes
from mapsheaf.model import POLYGON, POLYLINE

_MOVE_TO, _LINE_TO, _CLOSE_PATH = 1, 2, 7


def clip_to_square(shapes: Shapes, family: str, low: float, high: float) -> Shapes:
    """Clip shapes to the square from ``low`` to ``high`` on both axes (Sutherland and Hodgman, 1974)."""
    for normal, limit in ((1, low), (-1, -high), (1j, low), (-1j, -high)):
        next_points = next_vertices(shapes)
        distance = (shapes.points / normal).real - limit
        next_distance = (next_points / normal).real - limit
        path_idx = ragged.owners(shapes.sizes)
        inside = distance >= 0
        crosses = (inside != (next_distance >= 0)) & (family in (POLYLINE, POLYGON))
        if family == POLYLINE:
            crosses &= ~np.roll(ragged.run_start_mask(path_idx), -1)
        fraction = np.divide(
            distance,
            distance - next_distance,
            out=np.zeros_like(distance),
            where=crosses,
        )

        keep_mask = np.column_stack((inside, crosses))
        points = np.column_stack(
            (shapes.points, shapes.points + fraction * (next_points - shapes.points))
        )[keep_mask]
        path_idx = np.column_stack((path_idx, path_idx))[keep_mask]
        is_reentry = np.column_stack(
            (np.zeros_like(inside), ~inside & (family == POLYLINE))
        )[keep_mask]
        starts = np.flatnonzero(ragged.run_start_mask(path_idx) | is_reentry)
        sizes = np.diff(starts, append=len(points))
        shapes = Shapes(
            points,
            sizes,
            shapes.rows[path_idx[starts]],
            shapes.holes[path_idx[starts]],
            shapes.present,
        )
    return shapes


def snap_to_integer_grid(shapes: Shapes, family: str) -> Shapes:
    """Round coordinates to integers and drop repeated vertices and degenerate paths. Rings lose their closing vertex."""
    shapes = replace(shapes, points=np.rint(shapes.points))
    if family not in (POLYLINE, POLYGON):
        return shapes
    path_idx = ragged.owners(shapes.sizes)
    keep_mask = (
        shapes.points != next_vertices(shapes)
        if family == POLYGON
        else ragged.run_start_mask(path_idx, shapes.points)
    )
    shapes = shapes.with_vertices(
        keep_mask, np.bincount(path_idx[keep_mask], minlength=len(shapes.sizes))
    )
    if family == POLYLINE:
        return shapes.with_paths(shapes.sizes > 1)
    # With y pointing down, a shell has positive area. A hole is kept only if its shell is kept.
    is_valid = signed_areas(shapes) * np.where(shapes.holes, -1, 1) > 0
    shell_idx = np.maximum.accumulate(
        np.where(shapes.holes, 0, np.arange(len(is_valid)))
    )
    return shapes.with_paths(
        is_valid
        & is_valid[shell_idx]
        & ~shapes.holes[shell_idx]
        & (shapes.rows[shell_idx] == shapes.rows)
    )


def commands(shapes: Shapes, family: str) -> pa.BinaryArray:
    """Encode each row's geometry as varint-packed command integers. Rows with nothing to draw get empty bytes."""
    deltas = np.diff(shapes.points, prepend=0)
    is_row_start = ragged.run_start_mask(np.repeat(shapes.rows, shapes.sizes))
    deltas[is_row_start] = shapes.points[is_row_start]
    int_deltas = deltas.view(np.float64).astype(np.int64)

    has_line_to = family in (POLYLINE, POLYGON)
    has_close_path = family == POLYGON
    lengths = 2 * shapes.sizes + 1 + has_line_to + has_close_path
    path_offsets = ragged.offsets(lengths)
    integers = np.full(path_offsets[-1], -1)
    integers[path_offsets[:-1]] = _MOVE_TO | (1 if has_line_to else shapes.sizes) << 3
    if has_line_to:
        integers[path_offsets[:-1] + 3] = _LINE_TO | (shapes.sizes - 1) << 3
    if has_close_path:
        integers[path_offsets[1:] - 1] = _CLOSE_PATH | 1 << 3
    integers[integers < 0] = (int_deltas << 1) ^ (int_deltas >> 63)

    varint_groups = integers[:, None] >> (7 * np.arange(5))
    byte_mask = (varint_groups > 0) | (np.arange(5) == 0)
    data = (varint_groups & 0x7F | (varint_groups > 0x7F) << 7)[byte_mask].astype(
        np.uint8
    )
    byte_offsets = ragged.offsets(byte_mask.sum(axis=1))[
        ragged.offsets(shapes.per_row(lengths))
    ].astype(np.int32)
    return pa.Array.from_buffers(
        pa.binary(),
        len(shapes.present),
        [None, pa.py_buffer(byte_offsets), pa.py_buffer(data)],
    )
