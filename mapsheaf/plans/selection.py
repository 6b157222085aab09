"""Filtered reads of the archive: by layer name, path, partition, attribute or bounding box."""

from __future__ import annotations

from functools import partial, reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import array_size, coalesce, col, count, lit

from mapsheaf import runtime
from mapsheaf.functions.geometry import vertex_count
from mapsheaf.functions.names import conform_to_schema
from mapsheaf.model import FILE, GEOMETRY, POLYLINE
from mapsheaf.plans.inputs import (
    SOURCE_COLUMNS,
    ROADS,
    restore_archive_folder,
    features,
    read_with_schema,
)
from mapsheaf.sources.layers import read_layer

__all__ = [
    "layer_suffix_select",
    "path_list_read",
    "partition_folder_read",
    "attribute_filter",
    "bbox_filter",
]

LAYER_OPTIONS = (
    "ROAD_GENERAL1",
    "GENERAL1",
    "road_general1",
    "POI",
    "ADMINISTRATION",
    "ROAD",
    "LEGEND",
)
ROAD_PATHS = ("region=1/*/*.dbf", "region=2/*/*", "region=3")
WINDOW = (10.0, 20.0, 30.0, 40.0)

_SELECTION_SCHEMA = (
    f"layer_option string, {FILE} string, count bigint, error_text string"
)


def layer_suffix_select(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report what each of several layer names selects, since a layer name is only matched as a file name suffix."""
    archive_dir = restore_archive_folder(spark, data_dir)

    def count_features_per_set(layer: str) -> DataFrame:
        """Return the feature count of each matching set, plus a placeholder row so every layer name is reported."""
        placeholder = spark.range(1, numPartitions=1).select(
            lit(layer).alias("layer_option")
        )
        try:
            set_counts = (
                read_layer(spark, archive_dir, layer, columns=[FILE])
                .groupBy(FILE)
                .count()
            )
        except FileNotFoundError as error:
            return conform_to_schema(
                placeholder.withColumn("error_text", lit(str(error))), _SELECTION_SCHEMA
            )
        return conform_to_schema(placeholder, _SELECTION_SCHEMA).union(
            conform_to_schema(
                set_counts.withColumn("layer_option", lit(layer)), _SELECTION_SCHEMA
            )
        )

    selections = runtime.run_concurrently(
        spark, (partial(count_features_per_set, layer) for layer in LAYER_OPTIONS)
    )
    return (
        reduce(DataFrame.union, selections)
        .groupBy("layer_option")
        .agg(
            count(FILE).alias("n_sets"),
            coalesce(F.sum("count"), lit(0)).alias("n_features"),
            F.min(FILE).alias("first_path"),
            F.max(FILE).alias("last_path"),
            F.max("error_text").alias("error_text"),
        )
    )


def path_list_read(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count the lines and vertices of each road in three regions, using one read of two globs and a directory."""
    archive_dir = restore_archive_folder(spark, data_dir)
    paths = [f"{archive_dir}/{path}" for path in ROAD_PATHS]
    schema = ROADS.schema("LINK_ID", GEOMETRY)
    return read_with_schema(
        spark, paths, ROADS.name, schema, basePath=archive_dir, ignoreMissingPaths=True
    ).select(
        *SOURCE_COLUMNS,
        "LINK_ID",
        array_size(f"{GEOMETRY}.lines").alias("n_lines"),
        vertex_count(GEOMETRY, POLYLINE).alias("n_vertices"),
    )


def partition_folder_read(spark: SparkSession, data_dir: str) -> DataFrame:
    """Read the latest edition of the roads in the first four regions. Partition pruning skips all other files."""
    schema = f"{ROADS.schema('LINK_ID', 'NAME', GEOMETRY)}, region int, edition string"
    predicate = (col("region") <= 4) & (col("edition") == "2023b")
    return read_with_schema(
        spark,
        restore_archive_folder(spark, data_dir),
        ROADS.name,
        schema,
        partition_filter=predicate,
    )


def attribute_filter(spark: SparkSession, data_dir: str) -> DataFrame:
    """Read wide or one-way main roads surveyed since 2020. Geometry is decoded only for matching rows."""
    predicates = [
        ["CLASS", "<=", 3],
        [["WIDTH", ">=", 7.5], ["ONEWAY", "=", "true"]],
        ["SURVEYED", ">=", "2020-01-01"],
    ]
    columns = ("LINK_ID", "CLASS", "WIDTH", "ONEWAY", "SURVEYED", GEOMETRY)
    return features(spark, data_dir, ROADS, *columns, featureFilter=predicates)


def bbox_filter(
    spark: SparkSession, data_dir: str, trust_boxes: bool = True
) -> DataFrame:
    """Read roads whose envelope intersects ``WINDOW``, pruning sets and records by their declared bounding box.

    Intake validates that bounding boxes cover their geometries. Disable ``trust_boxes`` for unvalidated files.
    """
    return features(
        spark,
        data_dir,
        ROADS,
        "LINK_ID",
        "NAME",
        GEOMETRY,
        bbox=WINDOW,
        trustBoxes=trust_boxes,
    )
