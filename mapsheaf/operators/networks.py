"""Connected components and shortest distances in graphs whose nodes are 2D positions.

Arcs are partitioned into compact blocks of bounded size, and each block is solved in a single task.
Only boundary nodes (gates), which are shared between blocks, take part in later iterations, so the
iteration count depends on how many blocks a path crosses rather than how many arcs it has. Blocks
are ranges of arcs, not of nodes, so a high-degree node simply spans several blocks.

For blocks with few boundary nodes, the distances between those nodes are precomputed. These shortcuts
form additional blocks, which let a path cross any number of such blocks in one iteration.
"""

from __future__ import annotations

import math
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Observation, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    coalesce,
    col,
    collect_list,
    collect_set,
    count,
    expr,
    inline,
    lit,
    size,
    spark_partition_id,
    struct,
    when,
    xxhash64,
)

from mapsheaf import runtime
from mapsheaf.functions import grid
from mapsheaf.kernels import graphs, ragged
from mapsheaf.sources.storage import StagingFolder

# Minimum and maximum number of arcs per block.
ARCS_PER_BLOCK = (50_000, 1_000_000)
# Shortcuts cost one search per boundary node, which outweighs the iterations saved if a block has many of them.
MAX_SHORTCUT_BOUNDARY_NODES = 32

# Relative improvements below this are floating-point noise from a different summation order.
_ROUNDING_TOLERANCE = 1e-13
_NODE_COLUMNS = ["x", "y"]
_ENDPOINT_COLUMNS = ["x1", "y1", "x2", "y2"]


def connected_components(
    edges: DataFrame,
    resolution: float,
    arcs_per_block: tuple[int, int] = ARCS_PER_BLOCK,
) -> DataFrame:
    """Label each node (x, y) of the edges (x1, y1, x2, y2) with its component's root node (root_x, root_y).

    ``resolution`` is the typical edge length; it only affects how compact the blocks are.
    """
    runtime.ship_package(edges.sparkSession)
    return _find_components_recursive(
        edges.select(*_ENDPOINT_COLUMNS), resolution, arcs_per_block, depth=0
    )


def shortest_distances(
    arcs: DataFrame, resolution: float, arcs_per_block: tuple[int, int] = ARCS_PER_BLOCK
) -> DataFrame:
    """Return the shortest ``distance`` from any origin to each node (x, y), or null if it is unreachable.

    Each arc runs from (x1, y1) to (x2, y2) with a non-negative ``cost``; ``from_origin`` is true if
    it starts at an origin. ``resolution`` is the typical arc length.
    """
    spark = arcs.sparkSession
    runtime.ship_package(spark)
    initial_distance = when(col("from_origin"), 0.0).alias("known")
    arcs, counts = runtime.checkpoint_with(
        arcs.select(*_ENDPOINT_COLUMNS, "cost", initial_distance), n_arcs=count("*")
    )
    n_blocks = runtime.compute_task_count(spark, counts["n_arcs"], *arcs_per_block)
    if n_blocks == 1:
        return _compute_block_distances(
            arcs.coalesce(1).withColumn("block", lit(0)), gates_only=False
        ).drop("block")
    blocks_path = runtime.new_temp_folder(spark, "blocks")

    def append_blocks(
        new_arcs: DataFrame, first_block_id: int, n_new_blocks: int
    ) -> DataFrame:
        # Partition by block so that each iteration reads only the blocks with updated distances.
        partitioned = _partition_into_blocks(
            new_arcs, n_new_blocks, resolution
        ).withColumn("block", spark_partition_id() + first_block_id)
        partitioned.write.partitionBy("block").parquet(blocks_path, mode="append")
        return spark.read.schema(f"{arcs.schema.toDDL()}, block int").parquet(
            blocks_path
        )

    def with_boundary_distances(
        boundary_nodes: DataFrame, block_filter: Column
    ) -> DataFrame:
        # Pass each boundary node's current distance to its blocks as a self-loop with null cost.
        self_loops = boundary_nodes.select(
            "block", *_NODE_COLUMNS, *_NODE_COLUMNS, "distance"
        ).toDF("block", *_ENDPOINT_COLUMNS, "known")
        return (
            blocks.unionByName(self_loops, allowMissingColumns=True)
            .where(block_filter)
            .repartitionById(n_blocks, "block")
        )

    blocks, staging = append_blocks(arcs, 0, n_blocks), _create_staging_folder(spark)
    boundary_nodes, _ = _exchanged(_get_block_nodes(blocks), staging)
    shortcuts, counts = runtime.checkpoint_with(
        _build_shortcuts(with_boundary_distances(boundary_nodes, lit(True))),
        n_arcs=count("*"),
    )
    if n_shortcut_blocks := math.ceil(counts["n_arcs"] / arcs_per_block[1]):
        blocks = append_blocks(shortcuts, n_blocks, n_shortcut_blocks)
        boundary_nodes = boundary_nodes.union(
            _get_block_nodes(blocks.where(col("block") >= n_blocks))
        )
        n_blocks += n_shortcut_blocks

    active_block_ids = list(range(n_blocks))
    while active_block_ids:
        is_active = expr(f"block IN ({', '.join(map(str, active_block_ids))})")
        local_distances = _compute_block_distances(
            with_boundary_distances(boundary_nodes, is_active), gates_only=True
        ).union(boundary_nodes.where(~is_active))
        previous_staging = staging
        staging = _create_staging_folder(spark)
        boundary_nodes, active_block_ids = _exchanged(local_distances, staging)
        previous_staging.discard()
    all_distances = _compute_block_distances(
        with_boundary_distances(boundary_nodes, lit(True)), gates_only=False
    )
    return all_distances.groupBy(*_NODE_COLUMNS).agg(
        F.min("distance").alias("distance")
    )


def _find_components_recursive(
    edges: DataFrame, resolution: float, arcs_per_block: tuple[int, int], depth: int
) -> DataFrame:
    """Contract each block's components to their roots, recurse on roots that share a node, and propagate the result."""
    edges, counts = runtime.checkpoint_with(edges, n_links=count("*"))
    n_blocks = runtime.compute_task_count(
        edges.sparkSession, counts["n_links"], *arcs_per_block
    )
    if n_blocks == 1:
        return runtime.checkpoint(_find_block_roots(edges.coalesce(1), depth))

    # Add reverse edges so that a block contains all neighbours of its nodes and each iteration merges many of them.
    arcs = edges.union(edges.select("x2", "y2", "x1", "y1"))
    local_roots = runtime.checkpoint(
        _find_block_roots(_partition_into_blocks(arcs, n_blocks, resolution), depth)
    )
    root = struct("root_x", "root_y")
    min_roots = runtime.checkpoint(
        local_roots.groupBy(*_NODE_COLUMNS).agg(
            F.min(root).alias("root"), count("*").alias("n_blocks")
        )
    )
    cross_block_edges = (
        local_roots.join(min_roots.where(col("n_blocks") > 1), _NODE_COLUMNS)
        .where(root != col("root"))
        .select(
            "root_x",
            "root_y",
            col("root.root_x").alias("x2"),
            col("root.root_y").alias("y2"),
        )
        .toDF(*_ENDPOINT_COLUMNS)
        .distinct()
    )
    merged_roots = _find_components_recursive(
        cross_block_edges, resolution, arcs_per_block, depth + 1
    ).toDF("root_x", "root_y", "top_x", "top_y")
    final_root_columns = [
        coalesce(f"top_{axis}", f"root_{axis}").alias(f"root_{axis}")
        for axis in _NODE_COLUMNS
    ]
    return (
        min_roots.select(*_NODE_COLUMNS, "root.*")
        .join(merged_roots, ["root_x", "root_y"], "left")
        .select(*_NODE_COLUMNS, *final_root_columns)
    )


def _partition_into_blocks(
    arcs: DataFrame, n_blocks: int, resolution: float
) -> DataFrame:
    with_z_order = arcs.withColumn(
        "__place__", grid.z_order(col("x1"), col("y1"), resolution)
    )
    return with_z_order.repartitionByRange(
        n_blocks, "__place__", *_ENDPOINT_COLUMNS
    ).drop("__place__")


def _find_block_roots(arcs: DataFrame, seed: int) -> DataFrame:
    """Label each node with its partition-local root: the node in its component with the smallest hash."""

    def process_partition(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        for block in _collect_partition(batches):
            nodes, sources, targets = _index_nodes(block)
            rank = np.empty(len(nodes), np.int64)
            rank[sources], rank[targets] = block["hash1"], block["hash2"]
            order = np.argsort(rank, kind="stable")
            rank[order] = np.arange(len(nodes))
            roots = nodes[
                order[
                    graphs.component_roots(rank[sources], rank[targets], len(nodes))[
                        rank
                    ]
                ]
            ]
            yield pa.record_batch(
                [nodes.real, nodes.imag, roots.real, roots.imag],
                [*_NODE_COLUMNS, "root_x", "root_y"],
            )

    hashes = {f"hash{end}": xxhash64(lit(seed), f"x{end}", f"y{end}") for end in (1, 2)}
    return arcs.withColumns(hashes).mapInArrow(
        process_partition, "x double, y double, root_x double, root_y double"
    )


def _compute_block_distances(blocks: DataFrame, gates_only: bool) -> DataFrame:
    """Compute each node's shortest distance within its block. Each block must be in its own partition."""

    def process_partition(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        for block in _collect_partition(batches):
            nodes, sources, targets = _index_nodes(block)
            initial_distances = np.full(len(nodes), np.inf)
            np.minimum.at(
                initial_distances, sources, block["known"].fill_null(np.inf).to_numpy()
            )
            distances = graphs.relax_distances(
                sources,
                targets,
                block["cost"].fill_null(0).to_numpy(),
                initial_distances,
            )
            if gates_only:
                boundary_indices = sources[block["cost"].is_null().to_numpy()]
                nodes = nodes[boundary_indices]
                distances = distances[boundary_indices]
            block_ids = pa.repeat(block["block"][0], len(nodes))
            nullable_distances = pa.array(distances, mask=distances == np.inf)
            yield pa.record_batch(
                [block_ids, nodes.real, nodes.imag, nullable_distances],
                ["block", *_NODE_COLUMNS, "distance"],
            )

    return blocks.mapInArrow(
        process_partition, "block int, x double, y double, distance double"
    )


def _build_shortcuts(blocks: DataFrame) -> DataFrame:
    """For blocks with few boundary nodes, build an arc from each boundary node to every other reachable in the block."""

    def process_partition(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        for block in _collect_partition(batches):
            if block["cost"].null_count > MAX_SHORTCUT_BOUNDARY_NODES:
                return
            nodes, sources, targets = _index_nodes(block)
            boundary_indices = sources[block["cost"].is_null().to_numpy()]
            costs = block["cost"].fill_null(0).to_numpy()
            for start_index in boundary_indices:
                distances = graphs.relax_distances(
                    sources,
                    targets,
                    costs,
                    np.where(nodes == nodes[start_index], 0, np.inf),
                )
                reachable = boundary_indices[
                    (boundary_indices != start_index)
                    & (distances[boundary_indices] < np.inf)
                ]
                start = np.full(len(reachable), nodes[start_index])
                end = nodes[reachable]
                endpoints = [start.real, start.imag, end.real, end.imag]
                yield pa.record_batch(
                    [*endpoints, distances[reachable]], [*_ENDPOINT_COLUMNS, "cost"]
                )

    return blocks.mapInArrow(
        process_partition, "x1 double, y1 double, x2 double, y2 double, cost double"
    )


def _get_block_nodes(blocks: DataFrame) -> DataFrame:
    endpoints = array(
        *(
            struct(col(f"x{end}").alias("x"), col(f"y{end}").alias("y"))
            for end in (1, 2)
        )
    )
    return (
        blocks.select("block", inline(endpoints))
        .distinct()
        .withColumn("distance", lit(None).cast("double"))
    )


def _create_staging_folder(spark: SparkSession) -> StagingFolder:
    return StagingFolder(runtime.shared_folder(spark))


def _exchanged(views: DataFrame, scratch: StagingFolder) -> tuple[DataFrame, list[int]]:
    """Synchronize the distances of boundary nodes across the blocks that share them.

    Returns one row per block and boundary node with the minimum distance, and the ids of the blocks it improves.
    The rows are written to Parquet and read back, which unlike a checkpoint also resets Spark's growing size estimates.
    """
    spark = views.sparkSession
    observation = Observation()
    local_distance = struct("block", col("distance").alias("own"))
    is_improved = col("distance") < coalesce("own", lit(math.inf)) * (
        1 - _ROUNDING_TOLERANCE
    )
    boundary_nodes = (
        views.groupBy(*_NODE_COLUMNS)
        .agg(
            F.min("distance").alias("distance"),
            collect_list(local_distance).alias("views"),
        )
        .where(size("views") > 1)
        .select(*_NODE_COLUMNS, "distance", inline("views"))
        .observe(observation, collect_set(when(is_improved, col("block"))).alias("to"))
        .select("block", *_NODE_COLUMNS, "distance")
    )
    output_path = f"{scratch.path}/gates"
    boundary_nodes.write.parquet(output_path)
    return spark.read.schema(boundary_nodes.schema).parquet(output_path), list(
        observation.get["to"]
    )


def _collect_partition(batches: Iterator[pa.RecordBatch]) -> list[pa.Table]:
    """Return a list holding the partition as a single table, or an empty list if the partition is empty."""
    batches = list(batches)
    return [pa.Table.from_batches(batches)] if batches else []


def _index_nodes(block: pa.Table) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Return a block's distinct nodes, and the source and target node index of each arc."""
    endpoints = [
        ragged.to_complex(block[f"x{end}"].to_numpy(), block[f"y{end}"].to_numpy())
        for end in (1, 2)
    ]
    nodes, indices = np.unique(np.concatenate(endpoints), return_inverse=True)
    return nodes, *np.split(indices, 2)
