"""Reshape features to long format, with one row per property or per vertex."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    array,
    col,
    get,
    inline,
    lit,
    posexplode,
    struct,
    transform,
)
from pyspark.sql.types import DoubleType, StructField

from mapsheaf.functions.geometry import paths, polygon_rings
from mapsheaf.functions.names import quoted
from mapsheaf.functions.text import plain_number, to_wkt
from mapsheaf.model import GEOMETRY, POLYGON, data_type_to_family
from mapsheaf.sources.schema import get_dbf_field_name


def properties(features: DataFrame, id_columns: Sequence[str]) -> DataFrame:
    """Unpivot all columns except ``id_columns`` into rows of property_name and property_value (as a string)."""
    pairs = [
        struct(
            lit(get_dbf_field_name(field)).alias("property_name"),
            _format_as_string(field).alias("property_value"),
        )
        for field in features.schema
        if field.name not in id_columns
    ]
    return features.select(*id_columns, inline(array(*pairs)))


def explode_vertices(features: DataFrame, id_columns: Sequence[str]) -> DataFrame:
    """Return one row per vertex, with its geometry family, x, y and z (null if absent).

    piece_no is the 1-based line or polygon index, ring_no the 1-based hole index (0 for non-holes), and
    vertex_no the 1-based position within the line, ring or point list.
    """
    family = data_type_to_family(features.schema[GEOMETRY].dataType)
    geom = col(GEOMETRY)
    if family == POLYGON:
        parts = transform(geom, polygon_rings)
    else:
        parts = transform(paths(geom, family), lambda path: array(path))
    return (
        features.select(*id_columns, posexplode(parts).alias("piece", "rings"))
        .select(*id_columns, "piece", posexplode("rings").alias("ring_no", "path"))
        .select(
            *id_columns,
            "piece",
            "ring_no",
            posexplode("path").alias("position", "vertex"),
        )
        .select(
            *id_columns,
            (col("piece") + 1).alias("piece_no"),
            "ring_no",
            (col("position") + 1).alias("vertex_no"),
            lit(family).alias("family"),
            *(get("vertex", axis).alias(name) for axis, name in enumerate("xyz")),
        )
    )


def _format_as_string(field: StructField) -> Column:
    value = col(quoted(field.name))
    if field.name == GEOMETRY:
        return to_wkt(GEOMETRY, data_type_to_family(field.dataType))
    return (
        plain_number(value) if field.dataType == DoubleType() else value.cast("string")
    )
