"""Flat-array representation of a batch of geometries, with conversion to and from nested Arrow columns."""

from __future__ import annotations

from dataclasses import dataclass, replace

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql.pandas.types import to_arrow_type

from mapsheaf.kernels import ragged
from mapsheaf.model import GEOMETRY_TYPES, MULTIPOINT, POINT, POLYGON, POLYLINE

_MIN_VERTICES = {POINT: 1, MULTIPOINT: 1, POLYLINE: 2, POLYGON: 4}


@dataclass(frozen=True)
class Shapes:
    """The paths (point lists, lines or rings) of a batch of rows.

    Per vertex: ``points`` holds x + iy and ``z`` holds the Z coordinate, masked where missing.
    Per path: ``sizes`` is the vertex count, ``rows`` is the row index (ascending) and ``holes`` flags
    the rings that are holes of the closest preceding shell.
    Per row: ``present`` is false for a null geometry.
    """

    points: np.ndarray
    sizes: np.ndarray
    rows: np.ndarray
    holes: np.ndarray
    present: np.ndarray
    z: np.ma.MaskedArray | None = None

    @property
    def starts(self) -> np.ndarray:
        """The index of each path's first vertex."""
        return ragged.offsets(self.sizes)[:-1]

    def per_row(self, path_values: np.ndarray | None = None) -> np.ndarray:
        """Sum ``path_values`` by row, or count the paths in each row if no values are given."""
        return np.bincount(self.rows, path_values, len(self.present)).astype(np.int64)

    def boxes(self) -> np.ndarray:
        """Return each row's bounding box (x_min, y_min, x_max, y_max), with -0.0 normalized and NaN for empty rows."""
        vertex_counts = self.per_row(self.sizes)
        x_min, x_max = ragged.min_max_per_list(self.points.real, vertex_counts)
        y_min, y_max = ragged.min_max_per_list(self.points.imag, vertex_counts)
        return np.column_stack((x_min, y_min, x_max, y_max)) + 0.0

    def with_vertices(self, index: np.ndarray, sizes: np.ndarray) -> Shapes:
        """Return a copy with the same paths, rebuilt from the vertices selected by ``index``."""
        z = None if self.z is None else self.z[index]
        return replace(self, points=self.points[index], sizes=sizes, z=z)

    def with_paths(self, index: np.ndarray) -> Shapes:
        """Return a copy with the same rows, rebuilt from the paths selected by ``index``."""
        sizes = self.sizes[index]
        selected = self.with_vertices(
            ragged.concat_ranges(self.starts[index], sizes), sizes
        )
        return replace(selected, rows=self.rows[index], holes=self.holes[index])


def nest(
    values: pa.Array, sizes: np.ndarray, null_mask: np.ndarray | None = None
) -> pa.ListArray:
    """Group consecutive ``values`` into lists of the given sizes."""
    mask = None if null_mask is None else pa.array(null_mask)
    return pa.ListArray.from_arrays(
        pa.array(ragged.offsets(sizes), pa.int32()), values, mask=mask
    )


def unnest(lists: pa.Array) -> tuple[pa.Array, np.ndarray]:
    """Return the flattened values and the size of each list. Null lists are treated as empty."""
    return lists.flatten(), pc.list_value_length(lists).fill_null(0).to_numpy().astype(
        np.int64
    )


def to_arrow(shapes: Shapes, family: str) -> pa.Array:
    """Build an Arrow geometry column for the given geometry family."""
    vertices = _build_vertex_array(shapes)
    null_mask = ~shapes.present
    if family == POLYGON:
        column = _build_polygon_array(shapes, nest(vertices, shapes.sizes))
    else:
        if family == POLYLINE:
            field_array = nest(nest(vertices, shapes.sizes), shapes.per_row())
        elif family == MULTIPOINT:
            field_array = nest(vertices, shapes.per_row(shapes.sizes))
        else:
            values, dims = unnest(vertices)
            field_array = nest(values, shapes.per_row(dims))
        column = pa.StructArray.from_arrays(
            [field_array], GEOMETRY_TYPES[family].names, mask=pa.array(null_mask)
        )
    return column.cast(to_arrow_type(GEOMETRY_TYPES[family]))


def from_arrow(column: pa.Array, family: str, with_z: bool = False) -> Shapes:
    """Flatten an Arrow geometry column. Malformed geometries are treated as null."""
    paths, rows, holes = _extract_paths(column, family)
    vertices, sizes = unnest(paths)
    ordinates, dims = unnest(vertices)
    values = np.append(ordinates.to_numpy(zero_copy_only=False), np.zeros(3))
    vertex_starts = ragged.offsets(dims)[:-1]
    points = ragged.to_complex(values[vertex_starts], values[vertex_starts + 1])
    z_values = values[vertex_starts + 2]

    is_valid_vertex = np.isfinite(points) & (
        (dims == 2) | ((dims == 3) & np.isfinite(z_values))
    )
    is_valid_path = sizes >= _MIN_VERTICES[family]
    is_valid_path[ragged.owners(sizes)[~is_valid_vertex]] = False
    if family == POLYGON:
        path_offsets = ragged.offsets(sizes)
        ring_idx = np.flatnonzero(is_valid_path)
        is_valid_path[ring_idx] = (
            points[path_offsets[ring_idx]] == points[path_offsets[ring_idx + 1] - 1]
        )
    present = np.bincount(rows, minlength=len(column)) > 0
    present[rows[~is_valid_path]] = False

    z = np.ma.masked_array(z_values, dims < 3) if with_z else None
    return Shapes(points, sizes, rows, holes, present, z).with_paths(present[rows])


def _build_vertex_array(shapes: Shapes) -> pa.ListArray:
    xy = np.ascontiguousarray(shapes.points).view(np.float64)
    if shapes.z is None:
        return nest(pa.array(xy), np.full(len(shapes.points), 2))
    dims = 3 - np.ma.getmaskarray(shapes.z)
    xyz = np.column_stack((xy.reshape(-1, 2), shapes.z.data))
    return nest(pa.array(xyz[np.arange(3) < dims[:, None]]), dims)


def _build_polygon_array(shapes: Shapes, rings: pa.ListArray) -> pa.ListArray:
    shell_idx = np.flatnonzero(~shapes.holes)
    holes = nest(rings.filter(shapes.holes), np.diff(shell_idx, append=len(rings)) - 1)
    polygons = pa.StructArray.from_arrays(
        [rings.take(shell_idx), holes], ["shell", "holes"]
    )
    return nest(polygons, shapes.per_row(~shapes.holes), ~shapes.present)


def _extract_paths(
    column: pa.Array, family: str
) -> tuple[pa.Array, np.ndarray, np.ndarray]:
    """Return all paths in the column, their row indices and a mask of the ones that are holes."""
    if family == POLYGON:
        polygons, counts = unnest(column)
        shells, hole_lists = polygons.flatten()
        holes, hole_counts = unnest(hole_lists)
        polygon_idx = np.concatenate(
            (np.arange(len(shells)), ragged.owners(hole_counts))
        )
        order = np.argsort(polygon_idx, kind="stable")
        ring_type = pa.list_(pa.list_(pa.float64()))
        rings = pa.concat_arrays([shells.cast(ring_type), holes.cast(ring_type)]).take(
            order
        )
        return rings, ragged.owners(counts)[polygon_idx[order]], order >= len(shells)
    (paths,) = column.flatten()
    counts = np.ones(len(column), np.int64)
    if family == POLYLINE:
        paths, counts = unnest(paths)
    elif family == POINT:
        paths = nest(paths, counts)
    return paths, ragged.owners(counts), np.zeros(len(paths), bool)
