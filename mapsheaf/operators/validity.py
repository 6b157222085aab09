"""Polygon validation and repair.

Both compare the edges of a feature with each other. Spark's array functions could only do that by comparing
all pairs, so these operators sweep over sorted edges in Arrow batches instead. Neither requires a shuffle.
"""

from __future__ import annotations

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    array_min,
    arrow_udf,
    col,
    exists,
    flatten,
    transform,
    when,
)

from mapsheaf import runtime
from mapsheaf.functions import geometry, measures
from mapsheaf.kernels import edges, rings, shapes
from mapsheaf.model import GEOMETRY, GEOMETRY_TYPES, POLYGON


def validate_polygons(polygons: DataFrame) -> DataFrame:
    """Add a ``verdict`` column with the first of these statuses that applies:

    missing, malformed (unusable geometry), crossing (two edges cross), no_area (a ring has zero area), hole_outside
    (a hole is outside its shell), repeated_vertex, winding (shells must be clockwise, holes counterclockwise), valid.
    """
    runtime.ship_package(polygons.sparkSession)
    geom = col(GEOMETRY)
    errors = col("__faults__")
    areas = col("__areas__")

    def oriented_ring_area(ring: Column, ring_index: Column) -> Column:
        return measures.signed_area(ring) * when(ring_index == 0, -1).otherwise(1)

    def is_zero_length(edge: Column) -> Column:
        return (edge["x1"] == edge["x2"]) & (edge["y1"] == edge["y2"])

    ring_areas = transform(
        geom,
        lambda polygon: transform(geometry.polygon_rings(polygon), oriented_ring_area),
    )
    checked = polygons.withColumns(
        {
            "__faults__": arrow_udf(
                _find_topology_errors, "crossing boolean, hole_outside boolean"
            )(geom),
            "__areas__": when(
                geometry.is_usable(GEOMETRY, POLYGON), flatten(ring_areas)
            ),
        }
    )
    status = (
        when(geom.isNull(), "missing")
        .when(areas.isNull(), "malformed")
        .when(errors["crossing"], "crossing")
        .when(exists(areas, lambda area: area == 0), "no_area")
        .when(errors["hole_outside"], "hole_outside")
        .when(
            exists(geometry.edges(GEOMETRY, POLYGON), is_zero_length), "repeated_vertex"
        )
        .when(array_min(areas) < 0, "winding")
        .otherwise("valid")
    )
    return checked.withColumn("verdict", status).drop("__faults__", "__areas__")


def repair_polygons(polygons: DataFrame) -> DataFrame:
    """Replace each geometry with a valid one that covers its interior under the even-odd rule.

    Both halves of a bow-tie polygon are kept, as is a hole outside its shell. Zero-area geometry becomes null.
    """
    runtime.ship_package(polygons.sparkSession)
    return polygons.withColumn(
        GEOMETRY, arrow_udf(_repair_polygon_array, GEOMETRY_TYPES[POLYGON])(GEOMETRY)
    )


def _find_topology_errors(column: pa.Array) -> pa.Array:
    geometries = shapes.from_arrow(column, POLYGON)
    holes = np.flatnonzero(geometries.holes)
    shells = np.flatnonzero(~geometries.holes)
    outside_holes = holes[
        ~rings.encloses(geometries, shells[np.searchsorted(shells, holes) - 1], holes)
    ]
    has_outside_hole = (
        np.bincount(geometries.rows[outside_holes], minlength=len(column)) > 0
    )
    has_crossing = edges.groups_with_crossings(
        edges.extract_ring_edges(geometries), len(column)
    )
    return pa.StructArray.from_arrays(
        [has_crossing, has_outside_hole], ["crossing", "hole_outside"]
    )


def _repair_polygon_array(column: pa.Array) -> pa.Array:
    boundary = edges.even_odd_boundary(shapes.from_arrow(column, POLYGON))
    return shapes.to_arrow(edges.polygons(boundary, len(column)), POLYGON)
