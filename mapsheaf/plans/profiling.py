"""Field-level profiling of every layer. Each profile takes a single pass over the archive.

Attributes are read as cells, which preserve each value's type from its source shapefile set. This
avoids schema merging, so layers whose sets have conflicting schemas need no special handling.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_append,
    avg,
    col,
    count,
    count_if,
    explode,
    hll_sketch_agg,
    hll_sketch_estimate,
    inline,
    lit,
    nullif,
    struct,
    when,
)
from pyspark.sql.types import ArrayType, StructType

from mapsheaf import model
from mapsheaf.functions.names import own_layer
from mapsheaf.model import CELLS, FILE, GEOMETRY, SHAPE_CODE
from mapsheaf.plans.inputs import restore_archive_folder, read_archive_headers
from mapsheaf.sources import catalog
from mapsheaf.sources.dbf import REAL, WHOLE
from mapsheaf.sources.layers import read_layer
from mapsheaf.sources.schema import virtual_schema

__all__ = [
    "integer_field_profile",
    "real_field_profile",
    "approx_field_distinct",
    "field_null_profile",
]

# 2^15 HyperLogLog registers give a standard error of 0.6%.
SKETCH_BITS = 15


def integer_field_profile(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the count, range and exact sum of each integer field. The sum may exceed 64 bits."""
    total = F.sum(col("whole").cast("decimal(28,0)")).alias("total")
    return _profile_numeric_fields(spark, data_dir, WHOLE, "whole", total)


def real_field_profile(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the count, range and mean of each floating-point field."""
    return _profile_numeric_fields(
        spark, data_dir, REAL, "real", avg("real").alias("mean_value")
    )


def approx_field_distinct(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate the number of distinct raw values per field, to distinguish keys from categorical fields."""
    value = nullif("stored", lit(""))
    cells = _read_feature_cells(spark, data_dir, ["stored"]).select(
        "own_layer", inline(CELLS)
    )
    return cells.groupBy("own_layer", col("name").alias("field_name")).agg(
        count(value).alias("n_values"),
        hll_sketch_estimate(hll_sketch_agg(value, SKETCH_BITS)).alias("n_distinct"),
    )


def field_null_profile(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count, per layer and column, the features in which the column is absent, null, empty or populated."""
    features = _read_feature_cells(
        spark, data_dir, ["whole", "real", "text"], SHAPE_CODE
    )
    shape_code = col(SHAPE_CODE)
    cell_type = features.schema[CELLS].dataType.elementType
    # Append one cell per feature: its geometry, or a placeholder with a null name if its set has no geometry.
    geometry_cell = struct(
        when(shape_code.isNotNull(), GEOMETRY),
        nullif(shape_code, lit(0)),
        lit(None),
        lit(None),
    )
    cells = features.select(
        "own_layer", inline(array_append(CELLS, geometry_cell.cast(cell_type)))
    )
    is_null = col("whole").isNull() & col("real").isNull() & col("text").isNull()
    cell_states = cells.select(
        "own_layer",
        "name",
        when(is_null, "null")
        .when(col("text") == "", "empty")
        .otherwise("filled")
        .alias("state"),
    )
    declared_fields = read_archive_headers(spark, data_dir).select(
        "own_layer", explode(catalog.candidate_fields()["name"]).alias("name")
    )

    count_exprs = [
        count_if(col("state") == state).alias(f"n_{state}")
        for state in ("null", "empty", "filled")
    ]
    state_counts = (
        cell_states.unionByName(declared_fields, allowMissingColumns=True)
        .groupBy("own_layer", "name")
        .agg(count("state").alias("n"), *count_exprs)
    )
    is_geometry_cell = col("name").isNull() | (col("name") == GEOMETRY)
    n_features = F.sum(when(is_geometry_cell, col("n")).otherwise(0)).over(
        Window.partitionBy("own_layer")
    )
    return state_counts.select(
        "own_layer",
        col("name").alias("column_name"),
        (n_features - col("n")).alias("n_absent"),
        "n_null",
        "n_empty",
        "n_filled",
    ).where("column_name IS NOT NULL")


def _read_feature_cells(
    spark: SparkSession, data_dir: str, cell_fields: list[str], *virtual_columns: str
) -> DataFrame:
    """Read every feature in the archive with its source layer and the requested fields of the cell struct."""
    cell_type = StructType([model.CELL_TYPE[field] for field in ("name", *cell_fields)])
    schema = virtual_schema(FILE, *virtual_columns).add(CELLS, ArrayType(cell_type))
    features = read_layer(spark, restore_archive_folder(spark, data_dir), schema=schema)
    return features.withColumn("own_layer", own_layer(col(FILE)))


def _profile_numeric_fields(
    spark: SparkSession, data_dir: str, kind: str, value_column: str, extra_agg: Column
) -> DataFrame:
    cells = _read_feature_cells(spark, data_dir, ["kind", value_column]).select(
        "own_layer", inline(CELLS)
    )
    return (
        cells.where(col("kind") == kind)
        .groupBy("own_layer", col("name").alias("field_name"))
        .agg(
            count(value_column).alias("n_values"),
            count_if(col(value_column).isNull()).alias("n_null"),
            F.min(value_column).alias("min_value"),
            F.max(value_column).alias("max_value"),
            extra_agg,
        )
    )
