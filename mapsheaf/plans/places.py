"""Spatial analysis of the places table. Places without a valid point geometry are excluded."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    count,
    explode,
    expr,
    lit,
    struct,
    try_divide,
    when,
)

from mapsheaf import runtime
from mapsheaf.functions import geometry, grid
from mapsheaf.model import GEOMETRY
from mapsheaf.operators.centres import with_kmeans_clusters
from mapsheaf.operators.containment import points_in_polygons
from mapsheaf.operators.density import dbscan
from mapsheaf.operators.layout import with_balanced_blocks
from mapsheaf.operators.nearest import join_nearest_line
from mapsheaf.plans.inputs import (
    DISTRICTS,
    STREETS,
    resolve_output_folder,
    read_place_positions,
    table,
)
from mapsheaf.sources.tables import StoredTable

__all__ = [
    "place_density_pyramid",
    "places_in_districts",
    "nearest_street",
    "place_clusters",
    "place_service_centres",
    "balanced_spatial_layout",
]

TOP_SQUARE_KM, FINEST_ZOOM = 32.0, 7
STREET_REACH_KM, STREET_TIE_KM = 1.0, 1e-9
NEIGHBOUR_KM, CORE_NEIGHBOURS = 0.1, 5
BLOCKS_PER_AXIS = 8
SERVICE_CENTRES = 12


def place_density_pyramid(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the place count, mean rating and most frequent category per grid cell at eight zoom levels."""
    cell_size_km = TOP_SQUARE_KM / 2**FINEST_ZOOM
    cell_keys = ["zoom_level", "grid_x", "grid_y"]
    finest_cells = (
        read_place_positions(spark, data_dir, "category", "rating")
        .groupBy(
            *(
                grid.cell_index(col(axis), cell_size_km).alias(f"grid_{axis}")
                for axis in "xy"
            ),
            "category",
        )
        .agg(
            count("*").alias("n"),
            count("rating").alias("n_rated"),
            F.sum("rating").alias("ratings"),
        )
    )
    scaled_indices = {
        name: expr(f"shiftright({name}, {FINEST_ZOOM} - zoom_level)")
        for name in cell_keys[1:]
    }
    category_stats = (
        finest_cells.withColumn(
            "zoom_level", explode(lit(list(range(FINEST_ZOOM + 1))))
        )
        .withColumns(scaled_indices)
        .groupBy(*cell_keys, "category")
        .agg(*(F.sum(name).alias(name) for name in ("n", "n_rated", "ratings")))
    )
    category_order = when(col("category").isNotNull(), struct(-col("n"), "category"))
    return category_stats.groupBy(*cell_keys).agg(
        F.sum("n").alias("n_places"),
        try_divide(F.sum("ratings"), F.sum("n_rated")).alias("mean_rating"),
        F.min(category_order)["category"].alias("top_category"),
    )


def places_in_districts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Left-join each place to every district that contains it, at any tier, boundaries included."""
    districts = DISTRICTS.read_usable(spark, data_dir, "tier", GEOMETRY)
    places = read_place_positions(spark, data_dir, once=False)
    return points_in_polygons(places, districts, ["district_id", "tier"]).drop("x", "y")


def nearest_street(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find the nearest street within 1 km of each place, breaking ties (e.g. at junctions) by smallest id."""
    streets = table(spark, data_dir, STREETS.name).where(STREETS.is_usable())
    matched = join_nearest_line(
        read_place_positions(spark, data_dir),
        streets,
        "street_id",
        STREET_REACH_KM,
        STREET_TIE_KM,
    )
    return matched.select("place_id", "street_id", col("distance").alias("distance_km"))


def place_clusters(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find dense clusters of places, such as town centres, with DBSCAN. Noise points have a null cluster_id."""
    clustered = dbscan(
        read_place_positions(spark, data_dir), "place_id", NEIGHBOUR_KM, CORE_NEIGHBOURS
    )
    return clustered.select("place_id", "n_neighbours", "is_core", "cluster_id")


def place_service_centres(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute twelve service centres with k-means and assign each place to the nearest one."""
    return with_kmeans_clusters(read_place_positions(spark, data_dir), SERVICE_CENTRES)


def balanced_spatial_layout(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Write places to 64 balanced spatial partitions in ``blocks``, with their bounding boxes in ``index``."""
    output_dir = resolve_output_folder(spark, output, "layout")
    partitioned_places = with_balanced_blocks(
        runtime.checkpoint(read_place_positions(spark, data_dir)), BLOCKS_PER_AXIS
    )
    blocks_table = StoredTable(spark, f"{output_dir}/blocks", ["block_no"])
    blocks_table.replace(partitioned_places.hint("rebalance", "block_no"))
    block_index = partitioned_places.groupBy("block_no").agg(
        count("*").alias("n_places"), *geometry.extent(col("x"), col("y"))
    )
    StoredTable(spark, f"{output_dir}/index").replace(block_index)
    return blocks_table.read()
