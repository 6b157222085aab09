"""Jobs on administrative areas, districts and parcels."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_prepend,
    array_size,
    coalesce,
    col,
    count,
    lit,
    struct,
    try_element_at,
    when,
)

from mapsheaf.functions import geometry, measures
from mapsheaf.functions.names import conform_to_schema
from mapsheaf.model import GEOMETRY, POLYGON
from mapsheaf.operators.adjacency import find_shared_borders
from mapsheaf.operators.dissolve import dissolve
from mapsheaf.operators.hierarchy import resolve_ancestors
from mapsheaf.operators.overlay import compute_intersection_areas
from mapsheaf.operators.ranking import first_per_key
from mapsheaf.plans.inputs import (
    ADMIN_AREAS,
    DISTRICTS,
    LAND_USE,
    SOURCE_COLUMNS,
    restore_archive_folder,
    features,
    resolve_output_folder,
)
from mapsheaf.plans.side_files import parse_addresses
from mapsheaf.sources.layers import read_layer, write_layer
from mapsheaf.sources.listing import Paths

__all__ = [
    "admin_area_summary",
    "area_household_totals",
    "area_dissolve",
    "landuse_overlay",
    "district_neighbours",
    "district_ancestry",
]

COVERING_TIER = 3
MIN_OVERLAP_KM2 = 1e-5


def summarize_areas(
    spark: SparkSession, folder: Paths, layer: str = ADMIN_AREAS.name
) -> DataFrame:
    """Read an area layer from a folder of mixed layers and aggregate geometry statistics and population by KIND."""
    columns = ["KIND", "POP", GEOMETRY]
    areas = conform_to_schema(
        read_layer(spark, folder, layer, columns=columns), ADMIN_AREAS.schema(*columns)
    )
    geom = col(GEOMETRY)
    return (
        areas.withColumn("box", geometry.envelope(GEOMETRY, POLYGON))
        .groupBy("KIND")
        .agg(
            count("*").alias("n_features"),
            coalesce(F.sum(array_size(geom)), lit(0)).alias("n_polygons"),
            coalesce(F.sum(geometry.hole_count(GEOMETRY)), lit(0)).alias("n_holes"),
            F.sum("POP").alias("population"),
            F.max("box.x_max").alias("x_max"),
            F.max("box.y_max").alias("y_max"),
        )
    )


def admin_area_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    """Summarize the archive's administrative areas by kind: features, polygons, holes, population and max x and y."""
    return summarize_areas(spark, restore_archive_folder(spark, data_dir))


def area_household_totals(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the address count, household count and households per square kilometre of each administrative area."""
    area_features = features(
        spark, data_dir, ADMIN_AREAS, "AREA_ID", "NAME", GEOMETRY
    ).where("AREA_ID IS NOT NULL")
    area_sizes = area_features.withColumn("area_km2", measures.area(GEOMETRY)).drop(
        GEOMETRY
    )
    areas = first_per_key(area_sizes, ["AREA_ID"], struct(*SOURCE_COLUMNS)).drop(
        *SOURCE_COLUMNS
    )
    address_totals = (
        parse_addresses(spark, data_dir)
        .select("address_id", col("area_id").alias("AREA_ID"), "households")
        .dropna(subset=["address_id", "AREA_ID"])
        .distinct()
        .groupBy("AREA_ID")
        .agg(count("*").alias("n_addresses"), F.sum("households").alias("n_households"))
    )
    totals = areas.join(address_totals, "AREA_ID", "left").fillna(
        0, ["n_addresses", "n_households"]
    )
    return totals.withColumn(
        "per_km2", when(col("area_km2") > 0, col("n_households") / col("area_km2"))
    )


def area_dissolve(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Dissolve the administrative areas by county and publish the result as the COUNTIES layer."""
    folder = resolve_output_folder(spark, output, "counties")
    schema = ADMIN_AREAS.schema("COUNTY", GEOMETRY)
    areas = read_layer(
        spark, restore_archive_folder(spark, data_dir), ADMIN_AREAS.name, schema=schema
    ).dropna()
    counts = areas.groupBy("COUNTY").agg(count("*").alias("n_features"))
    write_layer(
        counts.join(dissolve(areas, "COUNTY"), "COUNTY", "left"),
        folder,
        "COUNTIES",
        mode="overwrite",
    )
    return read_layer(spark, folder, "COUNTIES").select(
        "COUNTY",
        "n_features",
        coalesce(measures.area(GEOMETRY), lit(0.0)).alias("area_km2"),
        coalesce(measures.length(GEOMETRY, POLYGON), lit(0.0)).alias("boundary_km"),
        GEOMETRY,
    )


def landuse_overlay(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the area and share of each land-use parcel within each district of the tier that covers the land."""
    parcels = features(spark, data_dir, LAND_USE, "COVER", GEOMETRY)
    districts = DISTRICTS.read(
        spark, data_dir, GEOMETRY, where=col("tier") == COVERING_TIER
    )
    return (
        compute_intersection_areas(parcels, districts)
        .where(col("area") >= MIN_OVERLAP_KM2)
        .select(
            *SOURCE_COLUMNS,
            "district_id",
            "COVER",
            col("area").alias("area_km2"),
            (col("area") / col("left_area")).alias("parcel_share"),
        )
    )


def district_neighbours(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the pairs of same-tier districts that share edges, with the length of their shared border."""
    districts = DISTRICTS.read_usable(spark, data_dir, "tier", GEOMETRY)
    return find_shared_borders(districts, "district_id", "tier").withColumnRenamed(
        "length", "border_km"
    )


def district_ancestry(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each district's ancestors, and whether the chain ends at a root, a missing parent or a cycle."""
    ancestry = resolve_ancestors(
        DISTRICTS.read(spark, data_dir, "parent_id"), "district_id", "parent_id"
    )
    return ancestry.select(
        "district_id",
        "status",
        try_element_at(array_prepend("ancestors", col("district_id")), lit(-1)).alias(
            "top_id"
        ),
        array_size("ancestors").alias("depth"),
        "ancestors",
    )
