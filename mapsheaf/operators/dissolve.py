"""Dissolve (union) polygons by key.

A key's input polygons are never collected into one task. They are exploded into directed edges, and
an aggregation cancels shared borders, which run in opposite directions. The remaining edges are processed
in vertical strips of bounded size, so only the final outline of each key is merged in a single task.
"""

from __future__ import annotations

import math

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_append,
    array_prepend,
    arrays_zip,
    arrow_udf,
    coalesce,
    col,
    collect_list,
    collect_set,
    explode,
    flatten,
    inline,
    lit,
    pmod,
    sha2,
    sort_array,
    struct,
    xxhash64,
)

from mapsheaf import runtime
from mapsheaf.kernels import edges, ragged, shapes
from mapsheaf.model import GEOMETRY, GEOMETRY_TYPES, POLYGON

EDGES_PER_STRIP = 100_000

_ENDPOINT_COLUMNS = ("x1", "y1", "x2", "y2")
_EDGE_LIST_TYPE = (
    "array<struct<x1 double, y1 double, x2 double, y2 double, weight bigint>>"
)


def dissolve(
    polygons: DataFrame, key: str, edges_per_strip: int = EDGES_PER_STRIP
) -> DataFrame:
    """Return one valid geometry per non-null ``key`` with non-zero area. Inputs may overlap or contain duplicates."""
    runtime.ship_package(polygons.sparkSession)
    exploded = polygons.where(col(key).isNotNull()).select(
        key, explode(GEOMETRY).alias("polygon")
    )
    deduplicated = exploded.withColumn(
        "digest", sha2(col("polygon").cast("string"), 256)
    ).dropDuplicates([key, "digest"])
    remaining_edges = runtime.checkpoint(
        deduplicated.select(
            key,
            inline(
                arrow_udf(_extract_directed_edges, _EDGE_LIST_TYPE)(array("polygon"))
            ),
        )
        .groupBy(key, *_ENDPOINT_COLUMNS)
        .agg(F.sum("weight").alias("weight"))
        .where(col("weight") != 0)
    )
    strips = (
        _partition_into_strips(remaining_edges, key, edges_per_strip)
        .repartition(key, "strip")
        .groupBy(key, "strip", "left", "right")
        .agg(collect_list(struct(*_ENDPOINT_COLUMNS, "weight")).alias("edges"))
    )
    strip_outlines = strips.select(
        key,
        arrow_udf(_compute_strip_outline, _EDGE_LIST_TYPE)(
            "edges", "left", "right"
        ).alias("edges"),
    )
    merged_outlines = strip_outlines.groupBy(key).agg(
        flatten(collect_list("edges")).alias("edges")
    )
    return merged_outlines.select(
        key,
        arrow_udf(_assemble_polygons, GEOMETRY_TYPES[POLYGON])("edges").alias(GEOMETRY),
    )


def _partition_into_strips(
    edges_df: DataFrame, key: str, edges_per_strip: int
) -> DataFrame:
    """Replicate each edge to every strip it intersects. A strip spans x = ``left`` to ``right``.

    Split points are the start x of about one in ``edges_per_strip`` edges, sampled by hash, so
    strips are narrow where edges are dense. A key with few edges usually has a single strip.
    """
    is_sampled = pmod(xxhash64(*_ENDPOINT_COLUMNS), lit(edges_per_strip)) == 0
    split_points_by_key = runtime.checkpoint_lookup_table(
        edges_df.where(is_sampled)
        .groupBy(key)
        .agg(sort_array(collect_set("x1")).alias("walls"))
    )
    if split_points_by_key is None:
        return edges_df.withColumns(
            {"strip": lit(0), "left": lit(-math.inf), "right": lit(math.inf)}
        )
    split_points = coalesce("walls", array())
    strips = arrays_zip(
        array_prepend(split_points, -math.inf).alias("left"),
        array_append(split_points, math.inf).alias("right"),
    )
    intersecting_strips = F.filter(
        strips,
        lambda strip: (strip["left"] <= col("x2")) & (strip["right"] >= col("x1")),
    )
    strip_edges = edges_df.join(split_points_by_key, key, "left").select(
        *edges_df.columns, inline(intersecting_strips)
    )
    return strip_edges.withColumn("strip", F.hash("left"))


def _extract_directed_edges(column: pa.Array) -> pa.Array:
    return _edges_to_arrow(
        edges.even_odd_boundary(shapes.from_arrow(column, POLYGON)).rightward(),
        len(column),
    )


def _compute_strip_outline(
    lists: pa.Array, left: pa.Array, right: pa.Array
) -> pa.Array:
    noded = edges.node(_edges_from_arrow(lists), np.column_stack((left, right)))
    return _edges_to_arrow(
        edges.extract_boundary(noded, lambda depth: depth > 0), len(lists)
    )


def _assemble_polygons(lists: pa.Array) -> pa.Array:
    return shapes.to_arrow(
        edges.polygons(_edges_from_arrow(lists), len(lists)), POLYGON
    )


def _edges_from_arrow(lists: pa.Array) -> edges.Edges:
    items, sizes = shapes.unnest(lists)
    x1, y1, x2, y2, weight = (field.to_numpy() for field in items.flatten())
    return edges.Edges(
        ragged.owners(sizes),
        ragged.to_complex(x1, y1),
        ragged.to_complex(x2, y2),
        weight,
    )


def _edges_to_arrow(edge_batch: edges.Edges, n_groups: int) -> pa.Array:
    group, start, end, weight = edge_batch.take(
        np.argsort(edge_batch.group, kind="stable")
    )
    items = pa.StructArray.from_arrays(
        [start.real, start.imag, end.real, end.imag, weight],
        [*_ENDPOINT_COLUMNS, "weight"],
    )
    return shapes.nest(items, np.bincount(group, minlength=n_groups))
