"""Point-in-polygon spatial join.

Each polygon is split into grid tiles that hold only the few edges passing through them, so a point is
tested against a handful of edges regardless of polygon size. Tile size adapts to each polygon, which
spreads a polygon containing many points over many join keys and keeps small polygons on separate keys.

A point is shuffled once for every grid that it probes. Sparse grids with few, small tiles are therefore not
probed separately: their tiles are keyed by the cells of the main grid, which has the most polygons.
"""

from __future__ import annotations

import math
from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    array,
    array_max,
    array_min,
    col,
    collect_list,
    collect_set,
    concat,
    explode,
    greatest,
    inline,
    inline_outer,
    isnull,
    least,
    lit,
    log2,
    mode,
    sqrt,
    struct,
    transform,
    when,
    xxhash64,
)

from mapsheaf import runtime
from mapsheaf.functions import geometry, grid
from mapsheaf.functions.building import let
from mapsheaf.model import GEOMETRY, POLYGON

VERTICES_PER_TILE = 4
# Polygons with more vertices than this are tiled across multiple tasks.
MOST_VERTICES_CUT_IN_PLACE = 1_000
# Maximum number of tiles from a finer grid that a point may have to scan in one cell of the main grid.
MOST_TILES_PER_CELL = 2_000
# Target number of probe rows plus vertices per join task.
ROWS_PER_TASK = 150_000


def points_in_polygons(
    points: DataFrame, polygons: DataFrame, polygon_ids: Sequence[str]
) -> DataFrame:
    """Return one row per point (x, y) and polygon that contains or touches it, with ``polygon_ids`` and ``on_border``.

    Containment uses ray casting with the even-odd rule; an unmatched point gets a single row with nulls.
    The points are read once and keep their columns; identical rows are deduplicated.
    ``polygon_ids`` must uniquely identify the polygons, whose geometry must be well-formed.
    """
    box, x, y = col("box"), col("x"), col("y")
    extent = greatest(box["x_max"] - box["x_min"], box["y_max"] - box["y_min"])
    side = grid.nearest_cell_size(extent / sqrt(col("n_vertices") / VERTICES_PER_TILE))
    n_vertices = geometry.vertex_count(GEOMETRY, POLYGON).alias("n_vertices")
    with_bbox = polygons.select(
        *polygon_ids,
        GEOMETRY,
        n_vertices,
        geometry.envelope(GEOMETRY, POLYGON).alias("box"),
    )
    aggs = {
        "sides": collect_set("side"),
        "main_side": mode("side"),
        "vertices": F.sum("n_vertices"),
    }
    sized_polygons, metrics = runtime.checkpoint_with(
        with_bbox.withColumn("side", side), **aggs
    )

    main_side = metrics["main_side"] or 1.0
    sparse_sides = (
        _find_sparse_cell_sizes(sized_polygons, main_side)
        if any(size < main_side for size in metrics["sides"])
        else []
    )
    probed_sides = [size for size in metrics["sides"] if size not in sparse_sides] or [
        main_side
    ]
    points = runtime.checkpoint(points)
    probes = points.withColumn("probed_side", explode(lit(probed_sides)))
    tiles = _build_tiles(runtime.ensure_parallelism(sized_polygons), polygon_ids)
    join_side = when(col("side").isin(sparse_sides), main_side).otherwise(col("side"))
    probe_key = _join_key(x, y, col("probed_side"))
    tile_key = _join_key(
        col("cell_x") * col("side"), col("cell_y") * col("side"), join_side
    )
    if n_partitions := _estimate_join_partitions(
        points, probed_sides, metrics["vertices"] or 0
    ):
        probes = probes.repartition(n_partitions, *probe_key)
        tiles = tiles.repartition(n_partitions, *tile_key)
    join_condition = [
        *(left == right for left, right in zip(probe_key, tile_key, strict=True)),
        *(
            grid.cell_index(col(axis), col("side")) == col(f"cell_{axis}")
            for axis in "xy"
        ),
        geometry.boxes_overlap(box, x, y, x, y),
    ]
    # Force a sort-merge join: Spark can't estimate the number of tiles and might otherwise broadcast them.
    pairs = _with_cell_bounds(probes.join(tiles.hint("merge"), join_condition, "left"))
    crossings = aggregate(
        "edges",
        col("beyond"),
        lambda count, edge: count + _count_ray_crossings(edge, x, y),
    )

    def build_hit(count: Column) -> Column:
        return when(
            count.isNull() | (count % 2 == 1),
            struct(*polygon_ids, count.isNull().alias("on_border")),
        )

    hit = when(box.isNotNull(), let(crossings, build_hit))
    # Keep misses on one grid so that unmatched points still get a row. On the main grid, partial aggregation merges
    # most of them with a hit before the shuffle.
    probe_result = F.filter(
        array(hit), lambda match: match.isNotNull() | (col("probed_side") == main_side)
    )
    results = pairs.select(*points.columns, explode(probe_result).alias("hit"))
    hits = results.groupBy(*points.columns).agg(collect_set("hit").alias("hits"))
    return hits.select(*points.columns, inline_outer("hits"))


def _find_sparse_cell_sizes(polygons: DataFrame, main_side: float) -> list[float]:
    """Return the cell sizes of finer grids whose tile count, estimated from bounding boxes, overloads no main cell."""
    box, side = col("box"), col("side")

    def estimate_tile_count(axis: str) -> Column:
        start = col(f"cell_{axis}") * main_side
        return (
            least(box[f"{axis}_max"], start + main_side)
            - greatest(box[f"{axis}_min"], start)
        ) / side + 2

    bounds = box["x_min"], box["y_min"], box["x_max"], box["y_max"]
    covered = grid.explode_covered_cells(
        polygons.where(side < main_side), *bounds, main_side
    )
    cells = covered.groupBy("side", "cell_x", "cell_y").agg(
        F.sum(estimate_tile_count("x") * estimate_tile_count("y")).alias("n")
    )
    grids = cells.groupBy("side").agg(F.max("n").alias("n"))
    return [
        row["side"] for row in grids.where(col("n") <= MOST_TILES_PER_CELL).collect()
    ]


def _join_key(x: Column, y: Column, side: Column) -> list[Column]:
    """Return a position's cell indices and grid level as expressions, so they aren't stored in shuffled rows."""
    return [grid.cell_index(x, side), grid.cell_index(y, side), log2(side).cast("int")]


def _estimate_join_partitions(
    points: DataFrame, sides: list[float], n_vertices: int
) -> int | None:
    """Estimate the join's partition count, or return None if a skewed cell is too large for one task.

    Spark sizes partitions by compressed bytes, which would give a task too many of these rows to sort at once.
    Skewed joins are still left to Spark, because AQE only splits partitions of shuffles that it inserts itself.
    """
    cells = grid.with_cell(points, max(sides)).groupBy("cell_x", "cell_y").count()
    n_points, max_cell_points = (
        value or 0 for value in cells.agg(F.sum("count"), F.max("count")).first()
    )
    default_partitions = int(
        points.sparkSession.conf.get("spark.sql.shuffle.partitions")
    )
    required_partitions = math.ceil(
        (n_points * len(sides) + n_vertices) / ROWS_PER_TASK
    )
    return (
        max(default_partitions, required_partitions)
        if max_cell_points <= ROWS_PER_TASK
        else None
    )


def _build_tiles(polygons: DataFrame, ids: Sequence[str]) -> DataFrame:
    """Return one row per polygon and cell, with the ``edges`` whose bounding box intersects the cell.

    Edges are oriented upward. ``beyond`` counts those entirely to the ``right`` of the cell that cross the
    horizontal line through its ``bottom``. Cells entirely outside the polygon are dropped.
    """
    side, left, right, bottom = map(col, ("side", "left", "right", "bottom"))
    xs = concat("band.x1", "band.x2")
    x_indices = grid.cell_index_range(array_min(xs), array_max(xs), side)
    cells = _with_cell_bounds(
        _build_bands(polygons, ids).withColumn("cell_x", explode(x_indices))
    )
    cell_edges = F.filter(
        "band", lambda edge: (_x_min(edge) <= right) & (_x_max(edge) >= left)
    )
    right_edges = F.filter(
        "band",
        lambda edge: (edge["y1"] <= bottom)
        & (edge["y2"] > bottom)
        & (_x_min(edge) > right),
    )
    tile = array(struct(cell_edges.alias("edges"), F.size(right_edges).alias("beyond")))
    non_exterior_tile = F.filter(
        tile, lambda t: (F.size(t["edges"]) > 0) | (t["beyond"] % 2 == 1)
    )
    return cells.select(
        *ids, "cell_x", "cell_y", "side", "box", inline(non_exterior_tile)
    )


def _build_bands(polygons: DataFrame, ids: Sequence[str]) -> DataFrame:
    """Return one row per polygon and grid row, with the ``band`` of upward-oriented edges that intersect it.

    Rescanning a polygon's edges for every grid row avoids a shuffle, but is too slow for large polygons, whose edges
    are exploded and grouped instead. So are those of rows with duplicate IDs, which merge if their bounding boxes match.
    """
    side, box, row = map(col, ("side", "box", "cell_y"))
    key = [*ids, "side", "box"]
    edges = transform(geometry.edges(GEOMETRY, POLYGON), _orient_upward)
    skip_shuffle = col("n_vertices") <= MOST_VERTICES_CUT_IN_PLACE
    id_hash = xxhash64(*ids)
    duplicate_ids = runtime.checkpoint_lookup_table(
        polygons.groupBy(id_hash.alias("repeated")).count().where("count > 1")
    )
    if duplicate_ids is not None:
        polygons = polygons.join(duplicate_ids, id_hash == col("repeated"), "left")
        skip_shuffle &= isnull("repeated")
    row_edges = F.filter(
        "edges",
        lambda edge: (grid.cell_index(edge["y1"], side) <= row)
        & (grid.cell_index(edge["y2"], side) >= row),
    )
    map_side_bands = (
        polygons.where(skip_shuffle)
        .select(*key, edges.alias("edges"))
        .withColumn(
            "cell_y", explode(grid.cell_index_range(box["y_min"], box["y_max"], side))
        )
        .select(*key, "cell_y", row_edges.alias("band"))
    )
    shuffled_bands = (
        polygons.where(~skip_shuffle)
        .select(*key, explode(edges).alias("edge"))
        .withColumn(
            "cell_y",
            explode(grid.cell_index_range(col("edge.y1"), col("edge.y2"), side)),
        )
        .groupBy(*key, "cell_y")
        .agg(collect_list("edge").alias("band"))
    )
    return map_side_bands.union(shuffled_bands)


def _orient_upward(edge: Column) -> Column:
    flipped = struct(
        edge["x2"].alias("x1"),
        edge["y2"].alias("y1"),
        edge["x1"].alias("x2"),
        edge["y1"].alias("y2"),
    )
    return when(edge["y1"] <= edge["y2"], edge).otherwise(flipped)


def _x_min(edge: Column) -> Column:
    return least(edge["x1"], edge["x2"])


def _x_max(edge: Column) -> Column:
    return greatest(edge["x1"], edge["x2"])


def _with_cell_bounds(cells: DataFrame) -> DataFrame:
    column, row, side = map(col, ("cell_x", "cell_y", "side"))
    return cells.withColumns(
        {"left": column * side, "right": (column + 1.0) * side, "bottom": row * side}
    )


def _count_ray_crossings(edge: Column, x: Column, y: Column) -> Column:
    """Return the crossings a tile edge adds for a rightward ray from (x, y), or null if the point is on the edge.

    The edge counts once if the ray crosses it. In addition, at an endpoint to the right of the cell the ring
    continues into the edges counted by ``beyond``, so that count changes by one at the endpoint's y coordinate.
    """
    cross_product = (edge["x2"] - edge["x1"]) * (y - edge["y1"]) - (
        edge["y2"] - edge["y1"]
    ) * (x - edge["x1"])
    direct_crossing = (
        when((y > edge["y2"]) | ((x > edge["x1"]) & (x > edge["x2"])), 0)
        .when(
            ((x < edge["x1"]) & (x < edge["x2"])) | (cross_product > 0),
            (y < edge["y2"]).cast("int"),
        )
        .when(cross_product < 0, 0)
    )
    start_correction, end_correction = (
        (
            (edge[f"x{end}"] > col("right"))
            & (edge[f"y{end}"] > col("bottom"))
            & (edge[f"y{end}"] <= y)
        ).cast("int")
        for end in (1, 2)
    )
    return when(y < edge["y1"], 0).otherwise(
        direct_crossing + start_correction + end_correction
    )
