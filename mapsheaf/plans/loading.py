"""Jobs that load entire archive layers as typed tables. Deleted records are skipped; duplicates are kept."""

from __future__ import annotations

from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import array, array_compact, col, length, size, when

from mapsheaf.functions.geometry import simplified
from mapsheaf.functions.names import conform_to_schema, quoted
from mapsheaf.model import CHARSET, GEOMETRY, POLYGON, POLYLINE
from mapsheaf.operators.reshape import explode_vertices
from mapsheaf.plans import inputs
from mapsheaf.plans.inputs import (
    SOURCE_COLUMNS,
    restore_archive_folder,
    features,
    read_with_schema,
    read_with_inferred_schema,
)
from mapsheaf.sources.layers import read_layer
from mapsheaf.sources.options import DECLARED_ENCODING
from mapsheaf.sources.schema import attribute_names

__all__ = [
    "admin_area_load",
    "road_layer_load",
    "point_layer_load",
    "multipoint_layer_load",
    "attribute_table_read",
    "drifted_layer_merge",
    "all_layers_read",
    "column_projection",
    "user_schema_read",
    "declared_encoding_read",
    "logical_date_typing",
    "zm_layer_vertices",
    "simplified_polygons",
    "simplified_lines",
]


def admin_area_load(spark: SparkSession, data_dir: str) -> DataFrame:
    """Load the administrative areas of all sheets with their full polygon geometry, using a glob pattern."""
    return read_with_inferred_schema(
        spark,
        f"{restore_archive_folder(spark, data_dir)}/*/*/*.dbf",
        inputs.ADMIN_AREAS,
    )


def road_layer_load(spark: SparkSession, data_dir: str) -> DataFrame:
    """Load the road links of all sheets, resolving fields by name regardless of their order or width in each set."""
    return read_with_inferred_schema(
        spark, restore_archive_folder(spark, data_dir), inputs.ROADS
    )


def point_layer_load(spark: SparkSession, data_dir: str) -> DataFrame:
    """Load the points of interest, decoding names with the default charset, which preserves every byte."""
    return read_with_inferred_schema(
        spark, restore_archive_folder(spark, data_dir), inputs.POINTS_OF_INTEREST
    )


def multipoint_layer_load(spark: SparkSession, data_dir: str) -> DataFrame:
    """Load site entrances, reading plain, Z and M shapefiles as the same 2D multipoint type."""
    return read_with_inferred_schema(
        spark, restore_archive_folder(spark, data_dir), inputs.ENTRANCES
    )


def attribute_table_read(spark: SparkSession, data_dir: str) -> DataFrame:
    """Load the traffic rules, which have no .shp files and therefore no geometry column."""
    return read_with_inferred_schema(
        spark, restore_archive_folder(spark, data_dir), inputs.ROAD_RULES
    )


def drifted_layer_merge(spark: SparkSession, data_dir: str) -> DataFrame:
    """Load the land-use parcels, merging fields and widening types to handle schema drift between sets."""
    return read_with_inferred_schema(
        spark, restore_archive_folder(spark, data_dir), inputs.LAND_USE
    )


def all_layers_read(spark: SparkSession, data_dir: str) -> DataFrame:
    """Load the features of all layers with their name, ids and number of non-null attributes."""
    wide_df = inputs.rename_source_columns(
        read_layer(
            spark,
            restore_archive_folder(spark, data_dir),
            geometry=False,
            provenance=True,
        )
    )
    non_null_flags = [
        when(col(quoted(name)).isNotNull(), True)
        for name in attribute_names(wide_df.schema)
    ]
    return conform_to_schema(
        wide_df.withColumn("n_filled", size(array_compact(array(*non_null_flags)))),
        "file_path string, rec bigint, NAME string, AREA_ID bigint, LINK_ID bigint, POI_ID bigint,"
        " SITE_ID bigint, n_filled int",
    )


def column_projection(spark: SparkSession, data_dir: str) -> DataFrame:
    """Read three road attributes without decoding other fields or opening any .shp file."""
    schema = inputs.ROADS.schema("SURVEYED", "LANES", "LINK_ID")
    return read_layer(
        spark, restore_archive_folder(spark, data_dir), inputs.ROADS.name, schema=schema
    )


def user_schema_read(spark: SparkSession, data_dir: str) -> DataFrame:
    """Read roads with a user-specified schema: narrower numeric types, numbers as strings and a missing column."""
    schema = "WIDTH float, LINK_ID string, CLASS int, LANES bigint, SPEED string, SURVEYED string, TOLL double"
    return read_with_schema(
        spark, restore_archive_folder(spark, data_dir), inputs.ROADS.name, schema
    )


def declared_encoding_read(spark: SparkSession, data_dir: str) -> DataFrame:
    """Read point of interest names, decoded with the charset declared in each set's .cpg file."""
    folder = restore_archive_folder(spark, data_dir)
    schema = f"POI_ID bigint, {CHARSET} string, NAME string"
    poi_df = read_with_schema(
        spark,
        folder,
        inputs.POINTS_OF_INTEREST.name,
        schema,
        encoding=DECLARED_ENCODING,
    )
    return poi_df.withColumnRenamed(CHARSET, "charset_name").withColumn(
        "n_chars", length("NAME")
    )


def logical_date_typing(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return a DBF date field and a logical field, both as loaded strings and cast to date and boolean."""
    return features(spark, data_dir, inputs.ADMIN_AREAS, "FOUNDED", "COASTAL").select(
        *SOURCE_COLUMNS,
        "FOUNDED",
        col("FOUNDED").try_cast("date").alias("founded_on"),
        "COASTAL",
        col("COASTAL").try_cast("boolean").alias("is_coastal"),
    )


def zm_layer_vertices(spark: SparkSession, data_dir: str) -> DataFrame:
    """Explode the four layers that can contain elevations into one row per vertex, with z where available."""
    layers = (inputs.SPOT_HEIGHTS, inputs.ENTRANCES, inputs.RAILWAYS, inputs.LAND_USE)
    layer_dfs = (
        features(spark, data_dir, layer, GEOMETRY, dimensions=3) for layer in layers
    )
    return reduce(
        DataFrame.union, (explode_vertices(df, SOURCE_COLUMNS) for df in layer_dfs)
    )


def simplified_polygons(spark: SparkSession, data_dir: str) -> DataFrame:
    """Simplify administrative areas to their bounding boxes, for overview maps and coarse filters."""
    areas_df = features(spark, data_dir, inputs.ADMIN_AREAS, "AREA_ID", GEOMETRY)
    return areas_df.withColumn(GEOMETRY, simplified(GEOMETRY, POLYGON))


def simplified_lines(spark: SparkSession, data_dir: str) -> DataFrame:
    """Simplify roads and railways, matched by their shared layer name suffix, to their bounding box diagonals."""
    lines_df = features(
        spark, data_dir, inputs.Layer("GENERAL1", POLYLINE, "NAME string")
    )
    return lines_df.withColumn(GEOMETRY, simplified(GEOMETRY, POLYLINE))
