"""Jobs for inspecting features: previews, ids, properties and WKT geometry."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import (
    array,
    coalesce,
    col,
    collect_list,
    concat,
    inline,
    lit,
    posexplode,
    sort_array,
    struct,
    transform,
    when,
)

from mapsheaf import model
from mapsheaf.functions.names import quoted
from mapsheaf.functions.text import plain_number, to_wkt
from mapsheaf.model import CELLS, FAMILY_COLUMNS, FEATURE_ID, FILE, GEOMETRY, SHAPE_CODE
from mapsheaf.operators.reshape import properties
from mapsheaf.plans import inputs
from mapsheaf.sources.layers import read_first_features, read_layer
from mapsheaf.sources.schema import attribute_names, virtual_schema

__all__ = [
    "road_feature_dump",
    "feature_properties_long",
    "first_feature_properties",
    "layer_preview",
]

PREVIEW_ROWS = 20

_ID_COLUMN_ALIASES = {FILE: "file_path", FEATURE_ID: "fid"}


def road_feature_dump(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each road's stable feature id, ``<stem>.<record number>``, and its geometry as WKT."""
    schema = f"{FILE} string, {FEATURE_ID} string, {inputs.ROADS.schema(GEOMETRY)}"
    roads_df = read_layer(
        spark,
        inputs.restore_archive_folder(spark, data_dir),
        inputs.ROADS.name,
        schema=schema,
    )
    return roads_df.select(
        *_ID_COLUMN_ALIASES, to_wkt(GEOMETRY, model.POLYLINE).alias("wkt")
    ).withColumnsRenamed(_ID_COLUMN_ALIASES)


def feature_properties_long(spark: SparkSession, data_dir: str) -> DataFrame:
    """Unpivot the properties of each point of interest, including geometry, into name and string value rows."""
    folder = inputs.restore_archive_folder(spark, data_dir)
    poi_df = read_layer(
        spark, folder, inputs.POINTS_OF_INTEREST.name, provenance=True, featureId=True
    )
    geometry_col = (
        GEOMETRY
        if GEOMETRY in poi_df.columns
        else lit(None).cast(model.GEOMETRY_TYPES[model.POINT]).alias(GEOMETRY)
    )
    wide_df = poi_df.select(
        *_ID_COLUMN_ALIASES, *map(quoted, attribute_names(poi_df.schema)), geometry_col
    )
    return properties(wide_df, list(_ID_COLUMN_ALIASES)).withColumnsRenamed(
        _ID_COLUMN_ALIASES
    )


def first_feature_properties(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the properties of each shapefile set's first feature, using that set's fields and geometry family."""
    schema = virtual_schema(
        *_ID_COLUMN_ALIASES, CELLS, SHAPE_CODE, *FAMILY_COLUMNS.values()
    )
    first_features_df = read_layer(
        spark,
        inputs.restore_archive_folder(spark, data_dir),
        schema=schema,
        limitPerSet=1,
    )

    def build_property(name: Column, *candidates: Column) -> Column:
        return struct(
            name.alias("property_name"), coalesce(*candidates).alias("property_value")
        )

    attributes = transform(
        CELLS,
        lambda cell: build_property(
            cell["name"],
            cell["text"],
            cell["whole"].cast("string"),
            plain_number(cell["real"]),
        ),
    )
    geometry_property = build_property(
        lit(GEOMETRY),
        *(to_wkt(column, family) for family, column in FAMILY_COLUMNS.items()),
    )
    geometry_properties = when(
        col(SHAPE_CODE).isNotNull(), array(geometry_property)
    ).otherwise(array())
    return first_features_df.select(
        *_ID_COLUMN_ALIASES, inline(concat(attributes, geometry_properties))
    ).withColumnsRenamed(_ID_COLUMN_ALIASES)


def layer_preview(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the first administrative areas in file and record order, opening only the first few shapefile sets."""
    layer = inputs.ADMIN_AREAS
    folder = inputs.restore_archive_folder(spark, data_dir)
    preview_df = inputs.rename_source_columns(
        read_first_features(spark, folder, layer.name, layer.schema(), PREVIEW_ROWS)
    )
    sorted_rows_df = preview_df.agg(sort_array(collect_list(struct("*"))).alias("rows"))
    return sorted_rows_df.select(posexplode("rows")).select(
        (col("pos") + 1).alias("row_no"), "col.*"
    )
