"""Column expressions for planar lengths, areas and centroids. Only x and y coordinates are used."""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    array,
    array_repeat,
    flatten,
    get,
    lit,
    signum,
    sqrt,
    struct,
    transform,
    when,
    zip_with,
)

from mapsheaf.functions.building import accepts_name, let, total
from mapsheaf.functions.geometry import paths, polygon_rings


def squared_distance(dx: Column, dy: Column) -> Column:
    return dx * dx + dy * dy


@accepts_name
def length(geometry: Column, family: str) -> Column:
    """Return the total length of all lines or rings, excluding the gaps between them."""

    def path_length(path: Column) -> Column:
        def segment_length(vertex: Column, index: Column) -> Column:
            previous = get(path, index - 1)
            return sqrt(
                F.pow(vertex[0] - previous[0], 2) + F.pow(vertex[1] - previous[1], 2)
            )

        return total(transform(path, segment_length))

    return total(transform(paths(geometry, family), path_length))


def signed_area(ring: Column) -> Column:
    """Return the signed area of a ring, which is positive for counter-clockwise winding."""
    return total(_triangle_fan_areas(ring))


@accepts_name
def area(polygons: Column) -> Column:
    """Return the area of the shells minus the area of the holes, regardless of winding order."""
    return total(
        _transform_rings(polygons, lambda ring, sign: sign * F.abs(signed_area(ring)))
    )


@accepts_name
def area_and_centroid(polygons: Column) -> Column:
    """Return a struct of ``area`` and the centroid's ``x`` and ``y``, which are null unless the area is positive."""

    def ring_moments(ring: Column, sign: Column) -> Column:
        def sum_triangle_moments(areas: Column) -> Column:
            def moment(ring_area: Column, axis: int) -> Column:
                # A triangle's centroid is the mean of its vertices, one of which is the ring's first vertex.
                edge_terms = transform(
                    areas,
                    lambda area, i: area * (get(ring, i - 1)[axis] + ring[i][axis]),
                )
                return (total(edge_terms) + ring_area * get(ring, 0)[axis]) / 3

            def signed_moments(ring_area: Column) -> Column:
                return array(
                    *(
                        sign * signum(ring_area) * value
                        for value in (
                            ring_area,
                            moment(ring_area, 0),
                            moment(ring_area, 1),
                        )
                    )
                )

            return let(total(areas), signed_moments)

        return let(_triangle_fan_areas(ring), sum_triangle_moments)

    def add_moments(acc: Column, moments: Column) -> Column:
        return zip_with(acc, moments, lambda left, right: left + right)

    def finalize(sums: Column) -> Column:
        x, y = (when(sums[0] > 0, sums[axis] / sums[0]) for axis in (1, 2))
        return struct(sums[0].alias("area"), x.alias("x"), y.alias("y"))

    return aggregate(
        _transform_rings(polygons, ring_moments),
        array_repeat(lit(0.0), 3),
        add_moments,
        finalize,
    )


def distance_to_segment(
    x: Column, y: Column, x1: Column, y1: Column, x2: Column, y2: Column
) -> Column:
    """Return the shortest distance from a point to a segment. Zero-length segments are supported."""
    dx, dy = x2 - x1, y2 - y1
    projection = (x - x1) * dx + (y - y1) * dy
    length_sq = squared_distance(dx, dy)
    return (
        when(
            (projection <= 0) | (length_sq == 0), sqrt(squared_distance(x - x1, y - y1))
        )
        .when(projection >= length_sq, sqrt(squared_distance(x - x2, y - y2)))
        .otherwise(F.abs(dx * (y - y1) - dy * (x - x1)) / sqrt(length_sq))
    )


def _transform_rings(
    polygons: Column, func: Callable[[Column, Column], Column]
) -> Column:
    """Return an array of ``func(ring, sign)`` for all rings, where sign is 1 for shells and -1 for holes."""

    def apply_with_sign(ring: Column, index: Column) -> Column:
        return func(ring, when(index == 0, 1.0).otherwise(-1.0))

    return flatten(
        transform(
            polygons, lambda polygon: transform(polygon_rings(polygon), apply_with_sign)
        )
    )


def _triangle_fan_areas(ring: Column) -> Column:
    """For each vertex after the first, return the signed triangle area between its incoming edge and the first vertex.

    Using coordinates relative to a vertex avoids precision loss for shapes far from the origin.
    """

    def fan_areas(apex: Column) -> Column:
        def triangle_area(vertex: Column, index: Column) -> Column:
            endpoints = get(ring, index - 1), vertex
            x1, y1, x2, y2 = (
                endpoint[axis] - apex[axis] for endpoint in endpoints for axis in (0, 1)
            )
            return (x1 * y2 - x2 * y1) * 0.5

        return transform(ring, triangle_area)

    return let(get(ring, 0), fan_areas)
