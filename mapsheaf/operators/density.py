"""Exact density-based point clustering (DBSCAN; Ester et al., 1996) without materializing all pairs.

Points are first deduplicated by position. Neighbours are then counted using a grid pyramid: a cell
entirely within the radius counts as one weighted row, a sparse cell is compared point by point, and
a dense cell partly within the radius is subdivided. Clusters are built from cliques, cells so small
that all their points are neighbours, so the connected-components graph has only a few edges per clique.
"""

from __future__ import annotations

import math
from collections.abc import Callable
from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, col, count, expr, greatest, least, lit, when

from mapsheaf import runtime
from mapsheaf.functions import grid
from mapsheaf.functions.measures import squared_distance
from mapsheaf.operators.joins import skew_aware_join
from mapsheaf.operators.networks import connected_components

POSITIONS_PER_CELL = 256

_CELL_COLUMNS = ["cell_x", "cell_y"]
_CLIQUE_COLUMNS = ["clique_x", "clique_y"]
_ROOT_COLUMNS = ["root_x", "root_y"]
_POSITION_COLUMNS = ["x", "y"]
# Clique cell size as a fraction of the radius, chosen so that the diagonal is just under one radius.
_CLIQUE_SIZE_FACTOR = 0.7
_SUBDIVISIONS = 4
_MAX_LEVEL = 12


def dbscan(
    points: DataFrame,
    id_column: str,
    radius: float,
    min_points: int,
    positions_per_cell: int = POSITIONS_PER_CELL,
) -> DataFrame:
    """Add n_neighbours, is_core and cluster_id to each point (x, y).

    Neighbours are at most ``radius`` apart, and each point counts as its own neighbour. A core point
    has at least ``min_points`` neighbours. A cluster's id is the smallest id among its core points.
    A non-core point gets the smallest cluster id among its neighbouring core points, or null if there are none.
    """
    # Deduplicate by position, using the smallest point id as the key and the point count as the weight.
    positions = runtime.checkpoint(
        points.groupBy(*_POSITION_COLUMNS)
        .agg(count("*").alias("weight"), F.min(id_column).alias("least_id"))
        .withColumns(
            {
                name: grid.cell_index(col(axis), _CLIQUE_SIZE_FACTOR * radius)
                for name, axis in zip(_CLIQUE_COLUMNS, _POSITION_COLUMNS)
            }
        )
    )
    pyramid = _GridPyramid(positions, radius, positions_per_cell)
    classified = _with_neighbour_counts(positions, pyramid).withColumn(
        "is_core", col("n_neighbours") >= min_points
    )
    core_points = classified.where("is_core")
    reachable_cliques = _find_reachable_cliques(classified, pyramid)

    memberships = core_points.select("least_id", *_CLIQUE_COLUMNS).union(
        reachable_cliques.select("outsider", *_CLIQUE_COLUMNS).dropna()
    )
    cluster_ids = (
        memberships.join(
            _assign_cluster_ids(core_points, reachable_cliques), _CLIQUE_COLUMNS
        )
        .groupBy("least_id")
        .agg(F.min("cluster_id").alias("cluster_id"))
    )
    labels = classified.join(cluster_ids, "least_id", "left").select(
        *_POSITION_COLUMNS, "n_neighbours", "is_core", "cluster_id"
    )
    return points.join(labels, _POSITION_COLUMNS)


def _with_neighbour_counts(positions: DataFrame, pyramid: _GridPyramid) -> DataFrame:
    def sum_weights(pairs: DataFrame) -> DataFrame:
        return pairs.groupBy("least_id").agg(F.sum("weight").alias("weight"))

    counts = pyramid.summarize(
        positions.select(*_POSITION_COLUMNS, "least_id"), positions, sum_weights
    )
    return runtime.checkpoint(
        positions.join(counts.toDF("least_id", "n_neighbours"), "least_id")
    )


def _find_reachable_cliques(positions: DataFrame, pyramid: _GridPyramid) -> DataFrame:
    """Find the cliques that have a core point within the radius of each source.

    A source is either the core points of clique (from_x, from_y) or a non-core point, identified by ``outsider``.
    """

    def deduplicate_pairs(pairs: DataFrame) -> DataFrame:
        # Clique pairs are symmetric, so keep only one direction.
        is_ordered = expr(
            "from_x < clique_x OR (from_x = clique_x AND from_y < clique_y)"
        )
        should_keep = col("outsider").isNotNull() | is_ordered
        return (
            pairs.where(should_keep)
            .select("from_x", "from_y", "outsider", *_CLIQUE_COLUMNS)
            .distinct()
        )

    non_core_id = when(~col("is_core"), col("least_id"))
    probes = positions.select(*_POSITION_COLUMNS, *_CLIQUE_COLUMNS, non_core_id).toDF(
        *_POSITION_COLUMNS, "from_x", "from_y", "outsider"
    )
    return runtime.checkpoint(
        pyramid.summarize(probes, positions.where("is_core"), deduplicate_pairs)
    )


def _assign_cluster_ids(
    core_points: DataFrame, reachable_cliques: DataFrame
) -> DataFrame:
    core_pairs = reachable_cliques.where(col("outsider").isNull())
    edges = core_pairs.select(
        *(col(name).cast("double") for name in ("from_x", "from_y", *_CLIQUE_COLUMNS))
    )
    roots = connected_components(edges.toDF("x1", "y1", "x2", "y2"), resolution=1.0)
    roots = roots.select(*(col(name).cast("bigint") for name in roots.columns)).toDF(
        *_CLIQUE_COLUMNS, *_ROOT_COLUMNS
    )
    cliques = runtime.checkpoint(
        core_points.groupBy(*_CLIQUE_COLUMNS)
        .agg(F.min("least_id").alias("least_id"))
        .join(roots, _CLIQUE_COLUMNS, "left")
        .withColumns(
            {
                root_col: coalesce(root_col, clique_col)
                for root_col, clique_col in zip(_ROOT_COLUMNS, _CLIQUE_COLUMNS)
            }
        )
    )
    return skew_aware_join(
        cliques.drop("least_id"),
        cliques.groupBy(*_ROOT_COLUMNS).agg(F.min("least_id").alias("cluster_id")),
        _ROOT_COLUMNS,
    )


class _GridPyramid:
    """Multi-resolution grid index in which each level subdivides only the dense cells of the previous level."""

    def __init__(self, positions: DataFrame, radius: float, positions_per_cell: int):
        self._radius = radius
        self._top_side = 2.0 ** math.ceil(math.log2(2 * radius))
        self._crowded: list[DataFrame] = []
        for level in range(_MAX_LEVEL):
            indexed = self._placed(positions, level)
            cell_counts = indexed.groupBy(*_CELL_COLUMNS).count()
            dense_cells = runtime.checkpoint_lookup_table(
                cell_counts.where(col("count") > positions_per_cell).drop("count")
            )
            if dense_cells is None:
                break
            self._crowded.append(dense_cells)
            positions = indexed.join(dense_cells, _CELL_COLUMNS, "left_semi")

    def summarize(
        self,
        probes: DataFrame,
        targets: DataFrame,
        aggregate: Callable[[DataFrame], DataFrame],
    ) -> DataFrame:
        """Pair each probe with the weight and clique of the targets within the radius, and apply ``aggregate``.

        Pairs are partially aggregated at each level, so ``aggregate`` must also accept its own output.
        """
        x, y = col("x"), col("y")
        search_bbox = (
            x - self._radius,
            y - self._radius,
            x + self._radius,
            y + self._radius,
        )
        probe_cells = grid.explode_covered_cells(probes, *search_bbox, self._top_side)
        targets = self._placed(targets, 0)
        pairs = []
        for level, dense_cells in enumerate(self._crowded, start=1):
            pairs.append(
                self._one_by_one(
                    probe_cells, targets.join(dense_cells, _CELL_COLUMNS, "left_anti")
                )
            )
            targets = self._placed(
                targets.join(dense_cells, _CELL_COLUMNS, "left_semi"), level
            )
            probe_cells = grid.explode_child_cells(
                probe_cells.join(dense_cells, _CELL_COLUMNS, "left_semi"), _SUBDIVISIONS
            )
            intersects_cell, contains_cell = self._reaches_cell(level)
            cell_weights = runtime.checkpoint_lookup_table(
                targets.groupBy(*_CELL_COLUMNS, *_CLIQUE_COLUMNS).agg(
                    F.sum("weight").alias("weight")
                )
            )
            if cell_weights is not None:
                pairs.append(
                    probe_cells.where(contains_cell).join(cell_weights, _CELL_COLUMNS)
                )
            probe_cells = probe_cells.where(intersects_cell & ~contains_cell)
        pairs.append(self._one_by_one(probe_cells, targets))
        partial_aggregates = reduce(DataFrame.union, map(aggregate, pairs))
        return aggregate(partial_aggregates) if self._crowded else partial_aggregates

    def _reaches_cell(self, level: int) -> tuple[Column, Column]:
        """Return predicates for whether the cell's nearest and farthest points are within the probe's radius."""
        cell_size = self._top_side / _SUBDIVISIONS**level
        axis_offsets = [
            (
                col(cell) * cell_size - col(axis),
                col(axis) - (col(cell) + 1.0) * cell_size,
            )
            for cell, axis in zip(_CELL_COLUMNS, _POSITION_COLUMNS)
        ]
        nearest = [greatest(*offsets, lit(0.0)) for offsets in axis_offsets]
        farthest = [least(*offsets) for offsets in axis_offsets]
        return self._is_near(*nearest), self._is_near(*farthest)

    def _one_by_one(self, probe_cells: DataFrame, targets: DataFrame) -> DataFrame:
        candidates = targets.select(
            *_CELL_COLUMNS,
            *_CLIQUE_COLUMNS,
            "weight",
            col("x").alias("at_x"),
            col("y").alias("at_y"),
        )
        is_within_radius = self._is_near(col("x") - col("at_x"), col("y") - col("at_y"))
        # Force a sort-merge join: Spark can't estimate the size of the exploded probes and might broadcast them.
        return probe_cells.join(candidates.hint("merge"), _CELL_COLUMNS).where(
            is_within_radius
        )

    def _placed(self, positions: DataFrame, level: int) -> DataFrame:
        return grid.with_cell(positions, self._top_side / _SUBDIVISIONS**level)

    def _is_near(self, dx: Column, dy: Column) -> Column:
        return squared_distance(dx, dy) <= self._radius**2
