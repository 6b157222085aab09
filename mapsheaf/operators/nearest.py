"""Nearest-neighbour join from points to lines, within a maximum distance.

Points and segments are joined on grid cell. A cell with many points and many segments is subdivided,
and each child cell keeps only the segments that could be nearest to some position in it. This keeps
the number of comparisons per point low even in dense areas, without dropping any valid candidate.

A segment is within range of several cells, so it is shuffled by block of cells first and only then
exploded per cell. Skewed blocks, which are too large for one task, are shuffled by cell instead.
"""

from __future__ import annotations

import math
from collections.abc import Callable
from functools import reduce
from typing import NamedTuple

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    count,
    count_if,
    explode,
    greatest,
    inline,
    isnotnull,
    least,
    lit,
    min_by,
    shiftleft,
    when,
)

from mapsheaf import runtime
from mapsheaf.functions import geometry, grid
from mapsheaf.functions.measures import distance_to_segment
from mapsheaf.model import GEOMETRY, POLYLINE
from mapsheaf.operators.joins import skew_aware_join, co_partition

COMPARISONS_PER_CELL = 1_000_000
# Both limits count each position once, and each segment once per cell within its search radius.
ROWS_PER_BLOCK = 50_000
ROWS_PER_TASK = 150_000

_BLOCK_COLUMNS = ["block_x", "block_y"]
_CELL_COLUMNS = ["cell_x", "cell_y", "level"]
_JOIN_KEYS = ["column", "cell_y"]
_ENDPOINT_COLUMNS = ["x1", "y1", "x2", "y2"]
_CELLS_PER_BLOCK_SIDE = 8
_SUBDIVISIONS = 4
_MAX_LEVEL = 12
# Subdividing a cell costs about as much as comparing its segments with this many positions.
_SMALL_CELL_POSITIONS = 32
# The diagonal of a unit cell, rounded up.
_DIAGONAL_FACTOR = 1.4143
# Avoids an extra shuffle when DataFrames partitioned by block are joined on block and cell.
_CO_PARTITION_CONF = {"spark.sql.requireAllClusterKeysForCoPartition": "false"}


def join_nearest_line(
    points: DataFrame,
    lines: DataFrame,
    line_id: str,
    within: float,
    tie_tolerance: float = 0.0,
    comparisons_per_cell: int = COMPARISONS_PER_CELL,
) -> DataFrame:
    """Add the nearest line's ``line_id`` and ``distance`` to each point (x, y).

    Both are null if the distance to every line exceeds ``within``. Lines within ``tie_tolerance`` of the minimum
    distance are tied, and the smallest id is chosen. Line geometry must be usable; duplicate lines are allowed.
    """
    spark = points.sparkSession
    cell_size = 2.0 ** math.ceil(math.log2(2 * within))
    search_radius = within + tie_tolerance
    segments = lines.where(isnotnull(line_id)).select(
        line_id, inline(geometry.edges(GEOMETRY, POLYLINE))
    )
    points = runtime.checkpoint(points)
    blocks = _GridIndex(
        *runtime.checkpoint_all(
            *_assign_to_blocks(
                points.select("x", "y").distinct(), segments, cell_size, search_radius
            )
        )
    )
    skewed_blocks, row_counts = _find_skewed_blocks(
        _assign_to_cells(blocks, cell_size, search_radius), comparisons_per_cell
    )

    def find_nearest(
        cells: _GridIndex,
        key: list[str],
        apply_join_hint: Callable[[DataFrame], DataFrame],
    ) -> DataFrame:
        # The first pass finds the nearest line and the second resolves ties. Candidate pairs are never shuffled.
        group_keys = [*key, "x", "y"]
        distance = _segment_distance(col("x"), col("y"))
        candidates = (
            apply_join_hint(cells.positions)
            .join(cells.segments, key)
            .where(_is_within(distance, lit(within)))
        )
        nearest = candidates.groupBy(*group_keys).agg(
            F.min(distance).alias("distance"), min_by(line_id, distance).alias("first")
        )
        is_tied = (col(line_id) <= col("first")) & _is_within(
            distance, col("distance") + tie_tolerance
        )
        tied_candidates = (
            apply_join_hint(nearest).join(cells.segments, key).where(is_tied)
        )
        return (
            tied_candidates.groupBy(*group_keys, "distance")
            .agg(F.min(line_id).alias(line_id))
            .drop(*key)
        )

    def repartition_index(cells: _GridIndex, key: list[str], n_rows: int) -> _GridIndex:
        return _GridIndex(*co_partition(cells, key, math.ceil(n_rows / ROWS_PER_TASK)))

    regular_blocks = repartition_index(
        (
            blocks
            if skewed_blocks is None
            else blocks.without(skewed_blocks, _BLOCK_COLUMNS)
        ),
        _BLOCK_COLUMNS,
        row_counts["other_rows"],
    )
    # These partitions stay small regardless of input size, so use a shuffle hash join to avoid sorting.
    matches = find_nearest(
        _union_levels([_assign_to_cells(regular_blocks, cell_size, search_radius)]),
        _JOIN_KEYS + _BLOCK_COLUMNS,
        lambda df: df.hint("shuffle_hash"),
    )
    with runtime.defaults(spark, _CO_PARTITION_CONF):
        matches = runtime.checkpoint(matches)
    if skewed_blocks is not None:
        positions, segments = blocks.only(skewed_blocks, _BLOCK_COLUMNS)
        # Deduplicate segments first, since subdividing a cell never separates duplicates.
        unique_segments = runtime.checkpoint(
            segments.groupBy(*_BLOCK_COLUMNS, *_ENDPOINT_COLUMNS).agg(
                F.min(line_id).alias(line_id)
            )
        )
        # With nullable ids, the second pass would add a null filter and so could not reuse the first pass's shuffle.
        top_level_cells = _assign_to_cells(
            _GridIndex(positions, unique_segments.where(isnotnull(line_id))),
            cell_size,
            search_radius,
        ).dropping(_BLOCK_COLUMNS)
        regular_cells, segment_heavy_cells = _split_skewed_cells(
            top_level_cells, cell_size, tie_tolerance, comparisons_per_cell
        )
        partitioned_cells = repartition_index(
            _union_levels(regular_cells), _JOIN_KEYS, row_counts["crowded_rows"]
        )
        matches = matches.union(
            find_nearest(partitioned_cells, _JOIN_KEYS, lambda df: df.hint("merge"))
        )
        if segment_heavy_cells:
            # These cells have few positions and many segments, so broadcast the positions to avoid shuffling the segments.
            matches = matches.union(
                find_nearest(
                    _union_levels(segment_heavy_cells),
                    _JOIN_KEYS,
                    lambda df: runtime.checkpoint_lookup_table(df) or df,
                )
            )
    return skew_aware_join(
        points, matches.select("x", "y", line_id, "distance"), ["x", "y"], "left"
    )


class _GridIndex(NamedTuple):
    """Positions keyed by their cell or block, and segments replicated to each one in which they could be nearest."""

    positions: DataFrame
    segments: DataFrame

    def at_level(self, level: int) -> _GridIndex:
        return _GridIndex(*(df.withColumn("level", lit(level)) for df in self))

    def dropping(self, columns: list[str]) -> _GridIndex:
        return _GridIndex(*(df.drop(*columns) for df in self))

    def only(self, cells: DataFrame, key: list[str] = _CELL_COLUMNS) -> _GridIndex:
        return _GridIndex(*(df.join(cells, key, "left_semi") for df in self))

    def without(self, cells: DataFrame, key: list[str] = _CELL_COLUMNS) -> _GridIndex:
        return _GridIndex(*(df.join(cells, key, "left_anti") for df in self))


def _assign_to_blocks(
    positions: DataFrame, segments: DataFrame, cell_size: float, search_radius: float
) -> _GridIndex:
    """Assign each position to its block, and each segment to every block within the search radius."""
    block_size = cell_size * _CELLS_PER_BLOCK_SIDE
    indexed_dfs = grid.with_cell(positions, block_size), _explode_nearby_cells(
        segments, block_size, search_radius
    )
    return _GridIndex(
        *(
            df.withColumnsRenamed({"cell_x": "block_x", "cell_y": "block_y"})
            for df in indexed_dfs
        )
    )


def _assign_to_cells(
    blocks: _GridIndex, cell_size: float, search_radius: float
) -> _GridIndex:
    """Assign each block's positions and segments to cells within that block."""

    def clamp_to_block(axis: str, coordinate: Column) -> Column:
        block_start = col(f"block_{axis}") * (cell_size * _CELLS_PER_BLOCK_SIDE)
        return least(
            greatest(coordinate, block_start),
            block_start + cell_size * (_CELLS_PER_BLOCK_SIDE - 1),
        )

    cell_columns = {
        f"cell_{axis}": grid.cell_index(clamp_to_block(axis, col(axis)), cell_size)
        for axis in "xy"
    }
    return _GridIndex(
        blocks.positions.withColumns(cell_columns),
        _explode_nearby_cells(
            blocks.segments, cell_size, search_radius, clamp_to_block
        ),
    ).at_level(0)


def _find_skewed_blocks(
    cells: _GridIndex, max_comparisons: int
) -> tuple[DataFrame | None, dict[str, int]]:
    """Find blocks that have too many rows or a cell exceeding ``max_comparisons``.

    Returns those blocks, or None, and the row counts in skewed (``crowded_rows``) and other (``other_rows``) blocks.
    """
    positions, segments = (df.select(*_BLOCK_COLUMNS, *_CELL_COLUMNS) for df in cells)
    combined = positions.withColumn("is_position", lit(True)).union(
        segments.withColumn("is_position", lit(False))
    )
    n_pairs = count_if("is_position") * count_if(~col("is_position"))
    cell_stats = combined.groupBy(*_BLOCK_COLUMNS, *_CELL_COLUMNS).agg(
        count("*").alias("n_rows"), n_pairs.alias("n_pairs")
    )
    block_stats = cell_stats.groupBy(*_BLOCK_COLUMNS).agg(
        F.sum("n_rows").alias("n_rows"), F.max("n_pairs").alias("n_pairs")
    )
    is_skewed = (col("n_rows") > ROWS_PER_BLOCK) | (col("n_pairs") > max_comparisons)
    checkpointed_stats, counts = runtime.checkpoint_with(
        block_stats,
        n_crowded=count_if(is_skewed),
        crowded_rows=F.sum(when(is_skewed, col("n_rows"))),
        other_rows=F.sum(when(~is_skewed, col("n_rows"))),
    )
    n_skewed = counts.pop("n_crowded")
    skewed_blocks = (
        runtime.broadcast_if_small(checkpointed_stats.where(is_skewed), n_skewed)
        if n_skewed
        else None
    )
    return skewed_blocks, {name: n_rows or 0 for name, n_rows in counts.items()}


def _union_levels(levels: list[_GridIndex]) -> _GridIndex:
    """Union the cells of several levels, packing the level into the join key."""
    packed_key = shiftleft("cell_x", _MAX_LEVEL.bit_length()).bitwiseOR(col("level"))
    return _GridIndex(
        *(
            reduce(DataFrame.unionByName, dfs).withColumn("column", packed_key)
            for dfs in zip(*levels)
        )
    )


def _split_skewed_cells(
    cells: _GridIndex, cell_size: float, tie_tolerance: float, max_comparisons: int
) -> tuple[list[_GridIndex], list[_GridIndex]]:
    """Repeatedly subdivide cells that exceed ``max_comparisons``, up to the maximum level.

    Returns the regular cells, and the segment-heavy cells that exceed the limit but have too few positions to subdivide.
    """
    regular_cells, segment_heavy_cells = [], []
    is_segment_heavy = col("n_positions") <= _SMALL_CELL_POSITIONS
    for level in range(1, _MAX_LEVEL + 1):
        position_counts, segment_counts = (
            df.groupBy(*_CELL_COLUMNS).count() for df in cells
        )
        cell_stats = position_counts.withColumnRenamed("count", "n_positions").join(
            segment_counts.hint("merge"), _CELL_COLUMNS
        )
        skewed_cells, counts = runtime.checkpoint_with(
            cell_stats.where(col("count") > max_comparisons / col("n_positions")),
            all=count("*"),
            lopsided=count_if(is_segment_heavy),
        )
        if not counts["all"]:
            break
        skewed_cells = runtime.broadcast_if_small(skewed_cells, counts["all"])
        regular_cells.append(cells.without(skewed_cells))
        if counts["lopsided"]:
            segment_heavy_cells.append(cells.only(skewed_cells.where(is_segment_heavy)))
        if counts["lopsided"] == counts["all"]:
            return regular_cells, segment_heavy_cells
        cells = _subdivide_cells(
            cells.only(skewed_cells.where(~is_segment_heavy)),
            level,
            cell_size / _SUBDIVISIONS**level,
            tie_tolerance,
        )
    return [*regular_cells, cells], segment_heavy_cells


def _subdivide_cells(
    cells: _GridIndex, level: int, cell_size: float, tie_tolerance: float
) -> _GridIndex:
    """Subdivide cells and prune the segments that can't be nearest to any position in a child cell.

    A segment is pruned if it is over one diagonal plus ``tie_tolerance`` farther from the centre than the closest one.
    """
    exploded_segments = grid.explode_child_cells(
        cells.segments.hint("rebalance"), _SUBDIVISIONS
    )
    positions, child_segments = _GridIndex(
        grid.with_cell(cells.positions, cell_size), exploded_segments
    ).at_level(level)
    positions = runtime.checkpoint(positions)
    centre_distance = _segment_distance(
        (col("cell_x") + 0.5) * cell_size, (col("cell_y") + 0.5) * cell_size
    )
    min_distances = (
        child_segments.groupBy(*_CELL_COLUMNS)
        .agg(F.min(centre_distance).alias("best"))
        .join(positions, _CELL_COLUMNS, "left_semi")
    )
    is_candidate = centre_distance <= col("best") + (
        _DIAGONAL_FACTOR * cell_size + tie_tolerance
    )
    candidates = (
        child_segments.join(
            runtime.checkpoint_lookup_table(min_distances), _CELL_COLUMNS
        )
        .where(is_candidate)
        .drop("best")
    )
    return _GridIndex(positions, runtime.checkpoint(candidates))


def _explode_nearby_cells(
    segments: DataFrame,
    cell_size: float,
    search_radius: float,
    clamp: Callable[[str, Column], Column] = lambda axis, coordinate: coordinate,
) -> DataFrame:
    """Explode each segment into one row per cell within the search radius.

    Cells are enumerated one grid column at a time to keep long segments cheap. ``clamp`` restricts a
    coordinate on the given axis to the area of interest.
    """
    x1, y1, x2, y2 = map(col, _ENDPOINT_COLUMNS)
    x_indices = grid.cell_index_range(
        clamp("x", least(x1, x2) - search_radius),
        clamp("x", greatest(x1, x2) + search_radius),
        cell_size,
    )

    def interpolate_y(x: Column, fraction_if_vertical: float) -> Column:
        fraction = when(x1 == x2, fraction_if_vertical).otherwise((x - x1) / (x2 - x1))
        return y1 + (y2 - y1) * least(greatest(fraction, lit(0.0)), lit(1.0))

    left = col("cell_x") * cell_size
    y_bounds = interpolate_y(left - search_radius, 0.0), interpolate_y(
        left + cell_size + search_radius, 1.0
    )
    y_indices = grid.cell_index_range(
        clamp("y", least(*y_bounds) - search_radius),
        clamp("y", greatest(*y_bounds) + search_radius),
        cell_size,
    )
    return segments.withColumn("cell_x", explode(x_indices)).withColumn(
        "cell_y", explode(y_indices)
    )


def _is_within(distance: Column, max_distance: Column) -> Column:
    """Check ``distance <= max_distance``, first rejecting most pairs with a bounding-box test padded for rounding."""
    margin = 1.001 * max_distance
    in_x_range, in_y_range = (
        col(axis).between(
            least(f"{axis}1", f"{axis}2") - margin,
            greatest(f"{axis}1", f"{axis}2") + margin,
        )
        for axis in "xy"
    )
    return in_x_range & in_y_range & (distance <= max_distance)


def _segment_distance(x: Column, y: Column) -> Column:
    return distance_to_segment(x, y, *map(col, _ENDPOINT_COLUMNS))
