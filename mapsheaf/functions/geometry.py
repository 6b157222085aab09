"""Column expressions on geometry structure. ``family`` identifies which of the four geometry types a column holds."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    array,
    array_max,
    array_min,
    array_size,
    coalesce,
    concat,
    flatten,
    forall,
    get,
    lit,
    struct,
    transform,
    try_element_at,
    when,
)

from mapsheaf.functions.building import accepts_name, is_finite, let
from mapsheaf.model import (
    GEOMETRY_TYPES,
    MULTIPOINT,
    NO_FAMILY,
    POINT,
    POLYGON,
    POLYLINE,
    SHAPE_CODES,
    family_to_shape_codes,
)


def shape_code_to_family(code: Column) -> Column:
    """Map a shape code to its geometry family, or 'none' if it has no family."""
    return coalesce(
        *(when(code.isin(*family_to_shape_codes(name)), name) for name in SHAPE_CODES),
        lit(NO_FAMILY),
    )


def polygon_rings(polygon: Column) -> Column:
    """Return the shell of a polygon followed by its holes."""
    return concat(array(polygon["shell"]), coalesce(polygon["holes"], array()))


def paths(geometry: Column, family: str) -> Column:
    """Return the lines or rings of a geometry. A point or multipoint counts as a single path."""
    if family == POLYGON:
        return flatten(transform(geometry, polygon_rings))
    if family == POLYLINE:
        return geometry["lines"]
    return when(geometry.isNotNull(), array(vertices(geometry, family)))


@accepts_name
def vertices(geometry: Column, family: str) -> Column:
    """Return all vertices of a geometry as a flat array, including the closing vertex of each ring."""
    if family == POINT:
        return when(geometry.isNotNull(), array(geometry["point"]))
    if family == MULTIPOINT:
        return geometry["points"]
    if family in (POLYLINE, POLYGON):
        return flatten(paths(geometry, family))
    raise ValueError(f"Unknown geometry family {family!r}")


@accepts_name
def vertex_count(geometry: Column, family: str) -> Column:
    return aggregate(
        paths(geometry, family), lit(0), lambda acc, path: acc + array_size(path)
    )


@accepts_name
def hole_count(polygons: Column) -> Column:
    return aggregate(
        polygons, lit(0), lambda acc, x: acc + coalesce(array_size(x["holes"]), lit(0))
    )


def line_endpoints(lines: Column) -> tuple[Column, Column]:
    """Return the first vertex of the first line and the last vertex of the last line."""
    last = lit(-1)
    return get(get(lines["lines"], 0), 0), try_element_at(
        try_element_at(lines["lines"], last), last
    )


def segments(path: Column) -> Column:
    """Return the segments between consecutive vertices as structs of x1, y1, x2 and y2."""

    def make_segment(end: Column, start_index: Column) -> Column:
        start = get(path, start_index)
        return struct(
            start[0].alias("x1"),
            start[1].alias("y1"),
            end[0].alias("x2"),
            end[1].alias("y2"),
        )

    return transform(F.slice(path, 2, array_size(path)), make_segment)


@accepts_name
def edges(geometry: Column, family: str) -> Column:
    """Return the segments of all lines or rings of a geometry."""
    return flatten(transform(paths(geometry, family), segments))


@accepts_name
def is_usable(geometry: Column, family: str) -> Column:
    """Check whether a geometry is well-formed enough to measure and write. Never returns null.

    No part may be null or empty, except a polygon's list of holes. A vertex needs two or three finite
    coordinates and a line at least two vertices. A ring needs at least four vertices and must be closed.
    """

    def is_valid_path(path: Column) -> Column:
        has_min_vertices = (
            array_size(path) >= {MULTIPOINT: 1, POLYLINE: 2, POLYGON: 4}[family]
        )
        path_valid = has_min_vertices & forall(path, _is_valid_vertex)
        if family == POLYGON:
            path_valid &= F.slice(get(path, 0), 1, 2) == F.slice(
                try_element_at(path, lit(-1)), 1, 2
            )
        return path_valid

    if family == POINT:
        is_valid = _is_valid_vertex(geometry["point"])
    else:
        is_valid = let(
            paths(geometry, family),
            lambda parts: (array_size(parts) > 0) & forall(parts, is_valid_path),
        )
    return coalesce(is_valid, lit(False))


@accepts_name
def envelope(geometry: Column, family: str) -> Column:
    """Return the axis-aligned bounding box of a geometry as a struct of x_min, y_min, x_max and y_max."""

    def make_bbox(x_min: Column, y_min: Column, x_max: Column, y_max: Column) -> Column:
        return struct(
            x_min.alias("x_min"),
            y_min.alias("y_min"),
            x_max.alias("x_max"),
            y_max.alias("y_max"),
        )

    def split_axes(coords: Column) -> Column:
        xs = transform(coords, lambda vertex: vertex[0])
        ys = transform(coords, lambda vertex: vertex[1])
        return when(array_size(coords) > 0, array(xs, ys))

    def compute_bbox(axes: Column) -> Column:
        bounds = (
            array_min(axes[0]),
            array_min(axes[1]),
            array_max(axes[0]),
            array_max(axes[1]),
        )
        return when(axes.isNotNull(), make_bbox(*bounds))

    if family == POINT:
        x = get(geometry["point"], 0)
        y = get(geometry["point"], 1)
        return when(geometry.isNotNull(), make_bbox(x, y, x, y))
    return let(let(vertices(geometry, family), split_axes), compute_bbox)


def extent(x: Column, y: Column) -> list[Column]:
    """Return aggregate expressions for the bounding box of a group of points: x_min, y_min, x_max and y_max."""
    return [
        F.min(x).alias("x_min"),
        F.min(y).alias("y_min"),
        F.max(x).alias("x_max"),
        F.max(y).alias("y_max"),
    ]


def boxes_overlap(
    bbox: Column,
    x_min: Column | float,
    y_min: Column | float,
    x_max: Column | float,
    y_max: Column | float,
) -> Column:
    """Check whether a bounding box intersects a rectangle, including at an edge or corner."""
    return (
        (bbox["x_min"] <= x_max)
        & (bbox["x_max"] >= x_min)
        & (bbox["y_min"] <= y_max)
        & (bbox["y_max"] >= y_min)
    )


@accepts_name
def bbox_intersects(
    geometry: Column,
    family: str,
    x_min: float,
    y_min: float,
    x_max: float,
    y_max: float,
) -> Column:
    """Check whether a geometry's bounding box intersects a query window, including at an edge or corner."""
    return let(
        envelope(geometry, family),
        lambda bbox: boxes_overlap(bbox, x_min, y_min, x_max, y_max),
    )


@accepts_name
def simplified(geometry: Column, family: str) -> Column:
    """Return a coarse approximation of a geometry for rendering at low zoom levels.

    Polygons become their bounding box and lines its lower-left to upper-right diagonal. Points are unchanged.
    """

    def bbox_to_geometry(bbox: Column) -> Column:
        low = array(bbox["x_min"], bbox["y_min"])
        high = array(bbox["x_max"], bbox["y_max"])
        if family == POLYLINE:
            return when(
                bbox.isNotNull(), struct(array(array(low, high)).alias("lines"))
            )
        shell = array(
            low,
            array(bbox["x_min"], bbox["y_max"]),
            high,
            array(bbox["x_max"], bbox["y_min"]),
            low,
        )
        no_holes = array().cast("array<array<array<double>>>")
        return when(
            bbox.isNotNull(),
            array(struct(shell.alias("shell"), no_holes.alias("holes"))),
        )

    if family in (POINT, MULTIPOINT):
        return geometry
    return let(envelope(geometry, family), bbox_to_geometry).cast(
        GEOMETRY_TYPES[family].simpleString()
    )


def point(x: Column, y: Column) -> Column:
    """Build a point geometry from x and y coordinates."""
    return struct(array(x, y).alias("point"))


def _is_valid_vertex(vertex: Column) -> Column:
    n_dims = array_size(vertex)
    is_2d_or_valid_3d = (n_dims == 2) | ((n_dims == 3) & is_finite(get(vertex, 2)))
    return is_2d_or_valid_3d & is_finite(get(vertex, 0)) & is_finite(get(vertex, 1))
