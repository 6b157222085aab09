"""Jobs that publish feature tables as shapefile layers. Each job reads its output back and returns it."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import array_size, col, concat, lit, regexp_extract, size

from mapsheaf import runtime
from mapsheaf.functions import measures, names
from mapsheaf.functions.geometry import vertex_count
from mapsheaf.model import FILE, GEOMETRY, POLYLINE, SET_NAME
from mapsheaf.operators.lines import split_by_grid
from mapsheaf.plans.inputs import (
    DISTRICTS,
    PLACES,
    STOP_GROUPS,
    STREETS,
    resolve_output_folder,
    table,
)
from mapsheaf.sources import shp
from mapsheaf.sources.layers import read_layer, write_layer
from mapsheaf.sources.publication import publishing
from mapsheaf.sources.schema import field_metadata

__all__ = [
    "dbf_table_write",
    "line_layer_write",
    "polygon_layer_write",
    "point_z_layer_write",
    "multipoint_layer_append",
    "line_layer_retile",
]

STREET_NAME_BYTES = 80
GRID_SIDE_KM = 5.0
SLIVER_KM = 1e-6


def dbf_table_write(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Write place attributes as standalone .dbf tables, truncating text to the maximum field width."""
    output_dir = resolve_output_folder(spark, output, "place-table")
    places = table(spark, data_dir, PLACES.name).select(
        *_fields(
            PLACE_ID="place_id",
            NAME="place_name",
            CATEGORY="category",
            RATING="rating",
            IS_OPEN="is_open",
            OPENED="opened_on",
        )
    )
    write_layer(places, output_dir, "PLACES", mode="overwrite", truncateText=True)
    return read_layer(spark, output_dir, "PLACES")


def line_layer_write(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Write streets as the UTF-8 line layer STREETS, partitioned by map sheet. Large sheets span several sets."""
    output_dir = resolve_output_folder(spark, output, "streets")
    streets = STREETS.read(
        spark, data_dir, "sheet_id", "street_name", "lanes", "one_way", GEOMETRY
    ).select(
        *_fields(STREET_ID="street_id"),
        col("street_name").alias(
            "NAME", metadata=field_metadata("C", STREET_NAME_BYTES)
        ),
        *_fields(LANES="lanes", ONEWAY="one_way"),
        GEOMETRY,
        concat(lit("Z"), col("sheet_id").cast("string")).alias(SET_NAME),
    )
    write_layer(
        streets,
        output_dir,
        "STREETS",
        mode="overwrite",
        encoding="UTF-8",
        truncateText=True,
    )
    published = read_layer(
        spark, output_dir, "STREETS", encoding="UTF-8", provenance=True
    )
    return published.select(
        "STREET_ID",
        _extract_file_number("^Z").alias("sheet_id"),
        "NAME",
        "LANES",
        "ONEWAY",
        GEOMETRY,
    )


def polygon_layer_write(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Write districts as the polygon layer DISTRICTS. The writer enforces the shapefile ring winding order."""
    output_dir = resolve_output_folder(spark, output, "districts")
    fields = _fields(DIST_ID="district_id", PARENT_ID="parent_id", TIER="tier")
    write_layer(
        table(spark, data_dir, DISTRICTS.name).select(*fields, GEOMETRY),
        output_dir,
        "DISTRICTS",
        mode="overwrite",
    )
    return read_layer(spark, output_dir, "DISTRICTS")


def point_z_layer_write(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Write places with a Z coordinate to PLACES3D and the rest to PLACES2D, so that no Z value is imputed."""
    output_dir = resolve_output_folder(spark, output, "places")
    has_z = PLACES.is_usable() & (array_size(col(GEOMETRY)["point"]) == 3)
    layer_specs = (
        ("PLACES3D", has_z, 3, "overwrite"),
        ("PLACES2D", ~has_z, 2, "append"),
    )
    with publishing(spark, output_dir) as publication:
        for layer, condition, dimensions, mode in layer_specs:
            places = PLACES.read(spark, data_dir, "sheet_id", GEOMETRY, where=condition)
            features = places.toDF("PLACE_ID", "SHEET_ID", GEOMETRY)
            write_layer(
                features,
                output_dir,
                layer,
                mode=mode,
                within=publication,
                dimensions=dimensions,
            )
    published = read_layer(spark, output_dir, dimensions=3, provenance=True)
    return published.select(
        "PLACE_ID", "SHEET_ID", names.own_layer(col(FILE)).alias("layer_name"), GEOMETRY
    )


def multipoint_layer_append(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Write stop groups as the multipoint layer STOPS: overwrite with the bus stops, then append the rest."""
    output_dir = resolve_output_folder(spark, output, "stops")
    stop_groups = table(spark, data_dir, STOP_GROUPS.name)
    is_bus = col("transport").eqNullSafe("bus")
    for load_no, (condition, mode) in enumerate(
        ((is_bus, "overwrite"), (~is_bus, "append")), start=1
    ):
        fields = [
            *_fields(GROUP_ID="group_id", SHEET_ID="sheet_id"),
            lit(load_no).alias("LOAD_NO"),
        ]
        write_layer(
            stop_groups.where(condition).select(*fields, GEOMETRY),
            output_dir,
            "STOPS",
            mode=mode,
        )
    return read_layer(spark, output_dir, "STOPS")


def line_layer_retile(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Clip streets to a new grid and write one set per tile. Return the length of each street in each tile."""
    output_dir = resolve_output_folder(spark, output, "street-squares")
    geom = col(GEOMETRY)
    length = measures.length(GEOMETRY, POLYLINE)
    clipped = split_by_grid(
        STREETS.read_usable(spark, data_dir, GEOMETRY), ["street_id"], GRID_SIDE_KM
    )
    tile_name = concat(
        lit("X"), col("grid_x").cast("string"), lit("Y"), col("grid_y").cast("string")
    )
    tiled_streets = runtime.checkpoint(
        clipped.where(length > SLIVER_KM).select(
            *_fields(STREET_ID="street_id"), GEOMETRY, tile_name.alias(SET_NAME)
        )
    )
    record_bytes = shp.line_record_size(
        size(geom["lines"]), vertex_count(GEOMETRY, POLYLINE)
    )
    set_sizes = tiled_streets.groupBy(SET_NAME).agg(
        (shp.HEADER_BYTES + F.sum(record_bytes)).alias("n_bytes")
    )
    write_layer(
        tiled_streets, output_dir, "STREETS", mode="overwrite", set_bytes=set_sizes
    )
    return read_layer(spark, output_dir, "STREETS", provenance=True).select(
        col("STREET_ID").alias("street_id"),
        _extract_file_number("^X").alias("grid_x"),
        _extract_file_number("Y").alias("grid_y"),
        length.alias("length_km"),
    )


def _fields(**column_mapping: str) -> list[Column]:
    return [col(source).alias(field) for field, source in column_mapping.items()]


def _extract_file_number(pattern: str) -> Column:
    """Extract the integer that follows ``pattern`` in the feature's source file name."""
    return regexp_extract(
        names.file_name(col(FILE)), f"{pattern}(-?[0-9]+)", 1
    ).try_cast("bigint")
