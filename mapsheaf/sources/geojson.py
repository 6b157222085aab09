"""Newline-delimited GeoJSON: one Feature object (RFC 7946) per line, for tools that don't read shapefiles."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import col, lit, reverse, struct, transform, when

from mapsheaf.functions import geometry, measures
from mapsheaf.functions.names import quoted
from mapsheaf.model import (
    GEOMETRY,
    MULTIPOINT,
    POINT,
    POLYGON,
    POLYLINE,
    data_type_to_family,
)

# Maps each geometry family to its GeoJSON type and coordinate nesting depth.
_GEOJSON_TYPES = {
    POINT: ("Point", 1),
    MULTIPOINT: ("MultiPoint", 2),
    POLYLINE: ("MultiLineString", 3),
    POLYGON: ("MultiPolygon", 4),
}


def write_geojson(features: DataFrame, folder: str) -> None:
    """Write each row as a Feature to a new folder, with all non-geometry columns as its properties."""
    family = data_type_to_family(features.schema[GEOMETRY].dataType)
    shape = col(GEOMETRY)
    geojson_geometry = struct(
        lit(_GEOJSON_TYPES[family][0]).alias("type"),
        _to_coordinates(shape, family).alias("coordinates"),
    )
    features.select(
        lit("Feature").alias("type"),
        struct(*(quoted(name) for name in features.columns if name != GEOMETRY)).alias(
            "properties"
        ),
        when(shape.isNotNull(), geojson_geometry).alias("geometry"),
    ).write.json(folder, ignoreNullFields=False)


def read_geojson(
    spark: SparkSession, folder: str, properties: str, family: str
) -> DataFrame:
    """Read each Feature's declared ``properties``, geometry_type and nested coordinates."""
    depth = _GEOJSON_TYPES[family][1]
    coordinates_ddl = "array<" * depth + "double" + ">" * depth
    schema = f"properties struct<{properties}>, geometry struct<type string, coordinates {coordinates_ddl}>"
    features = spark.read.json(folder, schema, mode="FAILFAST")
    return features.select(
        "properties.*",
        col("geometry.type").alias("geometry_type"),
        "geometry.coordinates",
    )


def _to_coordinates(shape: Column, family: str) -> Column:
    if family == POLYGON:
        return transform(
            shape,
            lambda polygon: transform(
                geometry.polygon_rings(polygon), _apply_right_hand_rule
            ),
        )
    return shape[{POINT: "point", MULTIPOINT: "points", POLYLINE: "lines"}[family]]


def _apply_right_hand_rule(ring: Column, position: Column) -> Column:
    """Orient shells counter-clockwise and holes clockwise, as GeoJSON's winding order is the reverse of shapefiles'."""
    expected_sign = when(position == 0, 1).otherwise(-1)
    return when(
        measures.signed_area(ring) * expected_sign < 0, reverse(ring)
    ).otherwise(ring)
