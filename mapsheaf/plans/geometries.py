"""Jobs that measure, serialize, validate and clean feature table geometries."""

from __future__ import annotations

from collections.abc import Callable, Sequence
from functools import reduce

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import array_size, coalesce, col, lit, when

from mapsheaf.functions import geometry, measures
from mapsheaf.functions.text import to_wkt
from mapsheaf.model import BBOX_COLUMNS, GEOMETRY, POLYGON, POLYLINE
from mapsheaf.operators.lines import simplify
from mapsheaf.operators.validity import repair_polygons, validate_polygons
from mapsheaf.plans.inputs import (
    BUILDINGS,
    DISTRICTS,
    PLACES,
    STOP_GROUPS,
    STREETS,
    FeatureTable,
    table,
)

__all__ = [
    "feature_envelopes",
    "geometry_wkt",
    "geometry_validity",
    "polygon_measures",
    "polygon_repair",
    "line_generalize",
]

GENERALIZATION_KM = 0.02

_TABLES_PER_FAMILY = (PLACES, STOP_GROUPS, STREETS, DISTRICTS)
_FEATURE_KEY = ["source_table", "feature_id"]


def feature_envelopes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each feature's bounding box and whether it intersects the assigned map sheet."""

    def build_columns(source: FeatureTable) -> list[Column | str]:
        return [
            "sheet_id",
            when(source.is_usable(), geometry.envelope(GEOMETRY, source.family)).alias(
                "box"
            ),
        ]

    envelopes_df = _union_feature_tables(
        spark, data_dir, _TABLES_PER_FAMILY, build_columns
    )
    intersects_sheet = geometry.boxes_overlap(col("box"), *map(col, BBOX_COLUMNS))
    return envelopes_df.join(
        table(spark, data_dir, "map_sheets"), "sheet_id", "left"
    ).select(*_FEATURE_KEY, "box.*", intersects_sheet.alias("on_sheet"))


def geometry_wkt(spark: SparkSession, data_dir: str) -> DataFrame:
    """Serialize each geometry as WKT that round-trips x and y exactly. Unusable geometries yield null."""

    def build_columns(source: FeatureTable) -> list[Column]:
        return [when(source.is_usable(), to_wkt(GEOMETRY, source.family)).alias("wkt")]

    return _union_feature_tables(spark, data_dir, _TABLES_PER_FAMILY, build_columns)


def geometry_validity(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the most severe validation error for each building and district polygon, or 'valid'."""
    polygons_df = _union_feature_tables(
        spark, data_dir, (BUILDINGS, DISTRICTS), lambda source: [GEOMETRY]
    )
    return validate_polygons(polygons_df).select(*_FEATURE_KEY, "verdict")


def polygon_measures(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each district's area, perimeter, centroid and polygon, hole and vertex counts.

    All measures are null if the geometry is unusable.
    """
    geometry_col = col(GEOMETRY)
    districts_df = DISTRICTS.read(
        spark, data_dir, when(DISTRICTS.is_usable(), geometry_col).alias(GEOMETRY)
    )
    return districts_df.withColumn("mass", measures.area_and_centroid(GEOMETRY)).select(
        "district_id",
        col("mass.area").alias("area_km2"),
        measures.length(GEOMETRY, POLYGON).alias("perimeter_km"),
        col("mass.x").alias("centroid_x"),
        col("mass.y").alias("centroid_y"),
        array_size(geometry_col).alias("n_polygons"),
        geometry.hole_count(GEOMETRY).alias("n_holes"),
        geometry.vertex_count(GEOMETRY, POLYGON).alias("n_vertices"),
    )


def polygon_repair(spark: SparkSession, data_dir: str) -> DataFrame:
    """Repair self-intersections, ring orientation and holes outside their shells in building footprints."""
    footprints_df = repair_polygons(BUILDINGS.read_usable(spark, data_dir, GEOMETRY))
    area = coalesce(measures.area(GEOMETRY), lit(0.0))
    return footprints_df.select("building_id", area.alias("area_km2"), GEOMETRY)


def line_generalize(spark: SparkSession, data_dir: str) -> DataFrame:
    """Simplify streets for small-scale maps, deviating at most 20 metres from the original line."""
    vertex_count = geometry.vertex_count(GEOMETRY, POLYLINE)
    streets_df = STREETS.read_usable(
        spark, data_dir, GEOMETRY, vertex_count.alias("n_before")
    )
    return simplify(streets_df, GENERALIZATION_KM).withColumn("n_after", vertex_count)


def _union_feature_tables(
    spark: SparkSession,
    data_dir: str,
    sources: Sequence[FeatureTable],
    build_columns: Callable[[FeatureTable], list],
) -> DataFrame:
    """Union ``sources``, selecting source_table, feature_id and the columns returned by ``build_columns``."""

    def read_source(source: FeatureTable) -> DataFrame:
        df = source.read(spark, data_dir, *build_columns(source)).withColumnRenamed(
            source.id_column, "feature_id"
        )
        return df.select(lit(source.name).alias("source_table"), "*")

    return reduce(DataFrame.union, map(read_source, sources))
