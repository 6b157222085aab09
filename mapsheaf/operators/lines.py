"""Line simplification and splitting by grid cell."""

from __future__ import annotations

from collections.abc import Callable, Sequence

import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    arrow_udf,
    col,
    collect_list,
    concat,
    get,
    greatest,
    least,
    lit,
    posexplode,
    sequence,
    size,
    sort_array,
    struct,
    transform,
)

from mapsheaf import runtime
from mapsheaf.functions import geometry, grid
from mapsheaf.kernels import lines as line_kernels
from mapsheaf.kernels import shapes
from mapsheaf.model import BBOX_COLUMNS, GEOMETRY, GEOMETRY_TYPES, POLYLINE


def simplify(lines: DataFrame, tolerance: float) -> DataFrame:
    """Simplify lines using the Douglas-Peucker algorithm with the given ``tolerance``."""

    def simplify_batch(column: pa.Array) -> pa.Array:
        return shapes.to_arrow(
            line_kernels.simplify_lines(shapes.from_arrow(column, POLYLINE), tolerance),
            POLYLINE,
        )

    runtime.ship_package(lines.sparkSession)
    return lines.withColumn(
        GEOMETRY, arrow_udf(simplify_batch, GEOMETRY_TYPES[POLYLINE])(GEOMETRY)
    )


def split_by_grid(
    lines: DataFrame, id_columns: Sequence[str], cell_size: float
) -> DataFrame:
    """Return one row per feature and grid cell (grid_x, grid_y), with the geometry clipped to that cell.

    ``id_columns`` must uniquely identify the features, whose geometry must be usable. A segment lying on a
    grid line belongs to the cell north or east of it. Features within a single cell pass through unchanged.
    """
    bbox = col("box")
    lines_with_bbox = runtime.checkpoint(
        lines.select(
            *id_columns, GEOMETRY, geometry.envelope(GEOMETRY, POLYLINE).alias("box")
        )
    )
    left, bottom, right, top = (
        grid.cell_index(bbox[bound], cell_size) for bound in BBOX_COLUMNS
    )
    is_single_cell = (left == right) & (bottom == top)
    single_cell_lines = lines_with_bbox.where(is_single_cell).select(
        *id_columns, left.alias("grid_x"), bottom.alias("grid_y"), GEOMETRY
    )
    return single_cell_lines.union(
        _split_lines(lines_with_bbox.where(~is_single_cell), id_columns, cell_size)
    )


def _split_lines(
    lines: DataFrame, id_columns: Sequence[str], cell_size: float
) -> DataFrame:
    x1, y1, x2, y2 = (col(name) for name in ("x1", "y1", "x2", "y2"))
    segments = (
        lines.select(
            *id_columns,
            posexplode(geometry.edges(GEOMETRY, POLYLINE)).alias("position", "segment"),
        )
        .select(*id_columns, "position", "segment.*")
        .where((x1 != x2) | (y1 != y2))
    )
    # A split point is [fraction along the segment, x, y]. Crossings use the grid line's exact coordinate.
    x_crossings = _grid_crossings(
        x1,
        x2,
        cell_size,
        lambda fraction, x: array(fraction, x, y1 + fraction * (y2 - y1)),
    )
    y_crossings = _grid_crossings(
        y1,
        y2,
        cell_size,
        lambda fraction, y: array(fraction, x1 + fraction * (x2 - x1), y),
    )
    endpoints = array(array(lit(0.0), x1, y1), array(lit(1.0), x2, y2))
    split_points = col("stops")
    start = col("start")
    end = col("end")
    subsegments = (
        segments.select(
            *id_columns,
            "position",
            sort_array(concat(endpoints, x_crossings, y_crossings)).alias("stops"),
        )
        .select(
            "*",
            posexplode(F.slice(split_points, 2, size(split_points))).alias(
                "step", "end"
            ),
        )
        .withColumn("start", get(split_points, "step"))
        .where(start[0] < end[0])
    )
    cell_columns = [
        grid.cell_index((start[axis] + end[axis]) / 2, cell_size).alias(name)
        for axis, name in ((1, "grid_x"), (2, "grid_y"))
    ]
    subsegment = struct(
        "position",
        "step",
        F.slice(start, 2, 2).alias("start"),
        F.slice(end, 2, 2).alias("end"),
    )
    grouped = subsegments.groupBy(*id_columns, *cell_columns).agg(
        sort_array(collect_list(subsegment)).alias("stretches")
    )
    return grouped.select(
        *id_columns,
        "grid_x",
        "grid_y",
        struct(_merge_segments(col("stretches")).alias("lines")).alias(GEOMETRY),
    )


def _grid_crossings(
    start: Column,
    end: Column,
    cell_size: float,
    make_point: Callable[[Column, Column], Column],
) -> Column:
    """Return ``make_point(fraction, coordinate)`` for each grid line that a segment crosses along one axis."""
    cells = grid.cell_index_range(least(start, end), greatest(start, end), cell_size)
    grid_line_indices = F.slice(cells, 2, size(cells))
    return transform(
        grid_line_indices,
        lambda index: make_point(
            (index * cell_size - start) / (end - start), index * cell_size
        ),
    )


def _merge_segments(segments: Column) -> Column:
    """Merge consecutive segments into lines wherever one starts at the end of the previous one."""
    n_segments = size(segments)

    def is_break(index: Column) -> Column:
        return ~get(segments, index)["start"].eqNullSafe(
            get(segments, index - 1)["end"]
        )

    def build_lines(breaks: Column) -> Column:
        def build_line(end_index: Column, line_index: Column) -> Column:
            start_index = get(breaks, line_index)
            return concat(
                array(get(segments, start_index)["start"]),
                F.slice(segments, start_index + 1, end_index - start_index)["end"],
            )

        return transform(F.slice(breaks, 2, n_segments), build_line)

    return geometry.let(F.filter(sequence(lit(0), n_segments), is_break), build_lines)
