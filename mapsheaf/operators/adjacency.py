"""Polygon adjacency based on shared edges."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, count_if, hypot, inline, when

from mapsheaf import runtime
from mapsheaf.functions import geometry
from mapsheaf.model import GEOMETRY, POLYGON


def find_shared_borders(
    polygons: DataFrame, id_column: str, group_column: str
) -> DataFrame:
    """Return the pairs of polygons that have the same ``group_column`` value and share an edge.

    Each pair appears once, as ``id_column`` and the greater ``neighbour_id``, with the number of shared
    edges (``n_edges``) and their total ``length``. Edges must match exactly, in either direction.

    An edge almost always belongs to at most two polygons, so its min and max polygon IDs give the pair.
    Only edges that occur more than twice, where polygons overlap, need a self-join.
    """
    x1, y1, x2, y2 = map(col, ("x1", "y1", "x2", "y2"))
    is_forward = (x1 < x2) | ((x1 == x2) & (y1 < y2))
    swaps = {"x1": (x1, x2), "y1": (y1, y2), "x2": (x2, x1), "y2": (y2, y1)}
    edge_key = [*swaps, group_column]
    edges = (
        polygons.select(
            id_column, group_column, inline(geometry.edges(GEOMETRY, POLYGON))
        )
        .where((x1 != x2) | (y1 != y2))
        .withColumns(
            {
                name: when(is_forward, coord).otherwise(swapped)
                for name, (coord, swapped) in swaps.items()
            }
        )
    )
    is_pair = col(id_column) < col("neighbour_id")
    is_overlap = col("n") > 2
    aggs = (
        F.min(id_column).alias(id_column),
        F.max(id_column).alias("neighbour_id"),
        count("*").alias("n"),
    )
    shared_edges, metrics = runtime.checkpoint_with(
        edges.groupBy(*edge_key).agg(*aggs).where(is_pair), crowded=count_if(is_overlap)
    )
    pairs = shared_edges.where(~is_overlap).drop("n")
    if metrics["crowded"]:
        overlap_edges = runtime.broadcast_if_small(
            shared_edges.where(is_overlap), metrics["crowded"]
        )
        edge_polygons = runtime.checkpoint(
            edges.join(overlap_edges, edge_key, "left_semi").distinct()
        )
        pairs = pairs.unionByName(
            edge_polygons.join(
                edge_polygons.withColumnRenamed(id_column, "neighbour_id"), edge_key
            ).where(is_pair)
        )
    return pairs.groupBy(id_column, "neighbour_id", group_column).agg(
        count("*").alias("n_edges"), F.sum(hypot(x2 - x1, y2 - y1)).alias("length")
    )
