"""Intersection areas between the polygons of two layers.

Both layers are decomposed into trapezoids, which are joined on grid cells. The intersection area of two trapezoids
has a closed form, so the rest is an aggregation, and no task ever holds a pair of whole polygons.
"""

from __future__ import annotations

from collections.abc import Iterator, Sequence
from functools import partial

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_append,
    col,
    collect_set,
    explode,
    greatest,
    least,
    lit,
    struct,
    when,
)

from mapsheaf import runtime
from mapsheaf.functions import geometry, grid
from mapsheaf.kernels import edges, shapes
from mapsheaf.model import BBOX_COLUMNS, GEOMETRY, POLYGON

_CORNER_COLUMNS = ("bottom_left", "bottom_right", "top_left", "top_right")
_TRAPEZOID_COLUMNS = ("x_min", "x_max", *_CORNER_COLUMNS, "whole_area", "own_side")


def compute_intersection_areas(left: DataFrame, right: DataFrame) -> DataFrame:
    """Return one row per pair of overlapping polygons, with ``area``, ``left_area`` and their non-geometry columns.

    The non-geometry columns must uniquely identify the polygons on each side. Polygon interiors follow
    the even-odd rule. Polygons that only touch can appear with a tiny area caused by floating-point
    rounding.
    """
    tasks = (
        partial(_decompose_into_trapezoids, polygons) for polygons in (left, right)
    )
    (left_trapezoids, left_cell_sizes), (right_trapezoids, right_cell_sizes) = (
        runtime.run_concurrently(left.sparkSession, tasks)
    )
    first = col("first")
    second = col("second")
    cell_size = col("side")
    # Deduplicate pairs: keep only the match on the coarser grid, in the cell with the bbox overlap's minimum corner.
    is_reference_cell = (
        (greatest(first["own_side"], second["own_side"]) == cell_size)
        & (
            grid.cell_index(greatest(first["x_min"], second["x_min"]), cell_size)
            == col("cell_x")
        )
        & (
            grid.cell_index(greatest(first["y_min"], second["y_min"]), cell_size)
            == col("cell_y")
        )
    )
    pairs = (
        _assign_grid_cells(left_trapezoids, right_cell_sizes, "first")
        .join(
            _assign_grid_cells(right_trapezoids, left_cell_sizes, "second").hint(
                "merge"
            ),
            ["cell_x", "cell_y", "side"],
        )
        .where(
            geometry.boxes_overlap(first, *(second[name] for name in BBOX_COLUMNS))
            & is_reference_cell
        )
    )
    id_columns = [
        trapezoid[name].alias(name)
        for trapezoid, df in ((first, left), (second, right))
        for name in _ids(df)
    ]
    areas = pairs.groupBy(*id_columns).agg(
        F.sum(_trapezoid_intersection_area(first, second)).alias("area"),
        F.max(first["whole_area"]).alias("left_area"),
    )
    return areas.where(col("area") > 0)


def _ids(polygons: DataFrame) -> list[str]:
    return [name for name in polygons.columns if name != GEOMETRY]


def _decompose_into_trapezoids(
    polygons: DataFrame,
) -> tuple[DataFrame, Sequence[float]]:
    """Return the trapezoids of all polygons, each with its polygon's grid cell size, and the distinct cell sizes."""
    id_columns = _ids(polygons)

    def decompose_batches(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            geometries = shapes.from_arrow(batch[GEOMETRY], POLYGON)
            trapezoids = edges.decompose_into_trapezoids(
                edges.even_odd_boundary(geometries)
            )
            rows = trapezoids["group"]
            boxes = geometries.boxes()
            heights = (
                trapezoids["top_left"]
                - trapezoids["bottom_left"]
                + (trapezoids["top_right"] - trapezoids["bottom_right"])
            )
            trapezoids["whole_area"] = (
                np.bincount(
                    rows, heights * (trapezoids["x_max"] - trapezoids["x_min"])
                )[rows]
                / 2
            )
            # Use a finer grid for polygons with many trapezoids, so that few of them share a cell.
            cells_per_axis = np.maximum(np.sqrt(np.bincount(rows)[rows]) / 4, 2)
            trapezoids["own_side"] = (boxes[:, 2:] - boxes[:, :2]).max(axis=1)[
                rows
            ] / cells_per_axis
            columns = [
                *batch.select(id_columns).take(rows).columns,
                *(trapezoids[name] for name in _TRAPEZOID_COLUMNS),
            ]
            yield pa.record_batch(columns, [*id_columns, *_TRAPEZOID_COLUMNS])

    runtime.ship_package(polygons.sparkSession)
    schema = ", ".join(
        [
            polygons.select(*id_columns).schema.toDDL(),
            *(f"{name} double" for name in _TRAPEZOID_COLUMNS),
        ]
    )
    trapezoids = polygons.mapInArrow(decompose_batches, schema).withColumns(
        {
            "y_min": least(*_CORNER_COLUMNS),
            "y_max": greatest(*_CORNER_COLUMNS),
            "own_side": grid.nearest_cell_size(col("own_side")),
        }
    )
    checkpointed, metrics = runtime.checkpoint_with(
        trapezoids, sides=collect_set("own_side")
    )
    return checkpointed, list(metrics["sides"])


def _assign_grid_cells(
    trapezoids: DataFrame, other_cell_sizes: Sequence[float], name: str
) -> DataFrame:
    """Assign each trapezoid to the cells it covers on its own grid and on the other layer's coarser grids."""
    own_size = col("own_side")
    coarser_sizes = F.filter(
        lit(other_cell_sizes).cast("array<double>"), lambda size: size > own_size
    )
    exploded = trapezoids.select(
        struct("*").alias(name),
        explode(array_append(coarser_sizes, own_size)).alias("side"),
    )
    return grid.explode_covered_cells(
        exploded, *(col(name)[bound] for bound in BBOX_COLUMNS), col("side")
    )


def _trapezoid_intersection_area(first: Column, second: Column) -> Column:
    """Integrate over x the overlap of the y ranges [b, t] and [c, u]: (|t - c| + |u - b| - |t - u| - |b - c|) / 2."""
    x_min = greatest(first["x_min"], second["x_min"])
    x_max = least(first["x_max"], second["x_max"])

    def interpolate_y(trapezoid: Column, edge: str, x: Column) -> Column:
        fraction = (x - trapezoid["x_min"]) / (trapezoid["x_max"] - trapezoid["x_min"])
        return (
            trapezoid[f"{edge}_left"]
            + (trapezoid[f"{edge}_right"] - trapezoid[f"{edge}_left"]) * fraction
        )

    edge_names = ("bottom", "top")
    first_ys, second_ys = (
        {
            edge: [interpolate_y(trapezoid, edge, x) for x in (x_min, x_max)]
            for edge in edge_names
        }
        for trapezoid in (first, second)
    )

    def mean_gap(first_edge: str, second_edge: str) -> Column:
        start, end = (
            y1 - y2 for y1, y2 in zip(first_ys[first_edge], second_ys[second_edge])
        )
        crossing_gap = (start * start + end * end) / F.abs(start - end)
        return when(start * end < 0, crossing_gap).otherwise(F.abs(start + end)) / 2

    gaps = (
        mean_gap("top", "bottom")
        + mean_gap("bottom", "top")
        - mean_gap("top", "top")
        - mean_gap("bottom", "bottom")
    )
    return gaps * (x_max - x_min) / 2
