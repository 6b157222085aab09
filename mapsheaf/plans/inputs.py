"""Input table schemas, archive layer definitions and the readers shared by the jobs.

Each table in ``TABLE_SCHEMAS`` is stored at ``<data_dir>/<name>.parquet``. Coordinates are planar, in kilometres.

If ``<data_dir>/archive_files``, ``partner_files``, ``json_files`` or ``csv_files`` exists as a plain folder,
file-based jobs read from it directly. Otherwise the table is first restored to a folder, once per application.
"""

from __future__ import annotations

from typing import Any, NamedTuple

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import col, concat, get, lit, raise_error, when
from pyspark.sql.types import DataType

from mapsheaf import runtime
from mapsheaf.functions.geometry import is_usable
from mapsheaf.functions.names import conform_to_schema
from mapsheaf.model import (
    FILE,
    GEOMETRY,
    GEOMETRY_TYPES,
    MULTIPOINT,
    POINT,
    POLYGON,
    POLYLINE,
    RECORD,
)
from mapsheaf.sources import catalog, storage
from mapsheaf.sources.layers import read_layer
from mapsheaf.sources.listing import Paths
from mapsheaf.sources.packed import restore_folder
from mapsheaf.sources.schema import rename_conflicting_columns

SOURCE_COLUMNS = ["file_path", "rec"]

_GEOMETRY_DDL = {
    family: f"{GEOMETRY} {data_type.simpleString()}"
    for family, data_type in GEOMETRY_TYPES.items()
}

TABLE_SCHEMAS = {
    # The archive, one row per file, with paths like region=3/edition=2023b/Z<sheet id>_<layer>.dbf.
    "archive_files": "file_path string, surveyor string, modified_at timestamp, file_bytes binary",
    # Shapefile sets from partner offices abroad, each in the coordinate system defined by its .prj.
    "partner_files": "file_path string, surveyor string, modified_at timestamp, file_bytes binary",
    # Upload log of subsequent updates, one row per received file.
    "delivery_files": """delivery_id bigint, file_name string, issued_at timestamp, arrived_at timestamp,
        file_bytes binary""",
    # JSON Lines files and address lists delivered with the maps, one row per file.
    "json_files": "file_name string, file_text string",
    "csv_files": "file_name string, file_text string",
    # Field specifications for each layer, and the map sheet index.
    "layer_specs": """layer_name string, field_name string, dbf_type string, field_length int, decimal_count int,
        is_required boolean, min_value double, max_value double""",
    "map_sheets": """sheet_id bigint, sheet_name string, region_no int,
        x_min double, y_min double, x_max double, y_max double""",
    # Feature tables extracted from a map database.
    "places": f"""place_id bigint, sheet_id bigint, place_name string, category string, rating double,
        is_open boolean, opened_on date, surveyed_at timestamp, received_at timestamp, {_GEOMETRY_DDL[POINT]}""",
    "stop_groups": f"group_id bigint, sheet_id bigint, group_name string, transport string, {_GEOMETRY_DDL[MULTIPOINT]}",
    "streets": f"""street_id bigint, sheet_id bigint, street_name string, road_class string, lanes int,
        speed_kmh double, one_way boolean, {_GEOMETRY_DDL[POLYLINE]}""",
    "buildings": f"""building_id bigint, sheet_id bigint, usage_label string, floors int, built_year int,
        {_GEOMETRY_DDL[POLYGON]}""",
    "districts": f"""district_id bigint, parent_id bigint, tier int, sheet_id bigint, district_name string,
        {_GEOMETRY_DDL[POLYGON]}""",
}


class Layer(NamedTuple):
    """An archive layer definition: its name, geometry family, and expected fields with their types."""

    name: str
    family: str | None
    fields: str

    def schema(self, *columns: str) -> str:
        """Return a DDL string for ``columns`` in the given order, defaulting to all fields and the geometry."""
        column_types = dict(field.split() for field in self.fields.split(","))
        if self.family:
            column_types[GEOMETRY] = GEOMETRY_TYPES[self.family].simpleString()
        return ", ".join(
            f"{column} {column_types[column]}" for column in columns or column_types
        )


ADMIN_AREAS = Layer(
    "P_AREA_ADMINISTRATION",
    POLYGON,
    "AREA_ID bigint, NAME string, KIND string, COUNTY bigint, POP bigint, FOUNDED string, COASTAL string",
)
LAND_USE = Layer(
    "LANDUSE",
    POLYGON,
    "PARCEL_ID bigint, COVER string, SCORE double, ZONING string, HOLDER string, REMARK string",
)
ROADS = Layer(
    "ROAD_GENERAL1",
    POLYLINE,
    "LINK_ID bigint, NAME string, CLASS bigint, LANES bigint, WIDTH double, SPEED double,"
    " ONEWAY string, SURVEYED string",
)
ROAD_CHANGES = Layer("ROAD_CHANGE", POLYLINE, f"{ROADS.fields}, EDIT string")
ROAD_RULES = Layer(
    "ROAD_RULES",
    None,
    "LINK_ID bigint, RULE string, AMOUNT double, SINCE string, MEMO string",
)
RAILWAYS = Layer("RAIL_GENERAL1", POLYLINE, "RAIL_ID bigint, NAME string, GAUGE bigint")
POINTS_OF_INTEREST = Layer(
    "POI", POINT, "POI_ID bigint, NAME string, CATEGORY bigint, RATING double"
)
SPOT_HEIGHTS = Layer("SPOT_HEIGHT", POINT, "SPOT_ID bigint, DRIFT double")
ENTRANCES = Layer("ENTRANCE", MULTIPOINT, "SITE_ID bigint, NAME string")


class FeatureTable(NamedTuple):
    """A feature table definition.

    ``has_copies`` marks tables where overlapping extracts produce duplicates. Rows sharing an id are identical.
    """

    name: str
    id_column: str
    family: str
    has_copies: bool

    def is_usable(self) -> Column:
        return is_usable(GEOMETRY, self.family)

    def read(
        self,
        spark: SparkSession,
        data_dir: str,
        *columns: Column | str,
        where: Column | None = None,
    ) -> DataFrame:
        """Read the id and ``columns``, deduplicated by id. Columns are evaluated before the deduplication shuffle."""
        df = table(spark, data_dir, self.name)
        df = (df if where is None else df.where(where)).select(self.id_column, *columns)
        return df.dropDuplicates([self.id_column]) if self.has_copies else df

    def read_usable(
        self, spark: SparkSession, data_dir: str, *columns: Column | str
    ) -> DataFrame:
        """Like ``read``, but return only features with usable geometry."""
        return self.read(spark, data_dir, *columns, where=self.is_usable())


PLACES = FeatureTable("places", "place_id", POINT, has_copies=True)
STOP_GROUPS = FeatureTable("stop_groups", "group_id", MULTIPOINT, has_copies=False)
STREETS = FeatureTable("streets", "street_id", POLYLINE, has_copies=True)
BUILDINGS = FeatureTable("buildings", "building_id", POLYGON, has_copies=True)
DISTRICTS = FeatureTable("districts", "district_id", POLYGON, has_copies=False)


def table_path(data_dir: str, name: str) -> str:
    return f"{data_dir}/{name}.parquet"


def table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    return spark.read.schema(TABLE_SCHEMAS[name]).parquet(table_path(data_dir, name))


def read_place_positions(
    spark: SparkSession, data_dir: str, *columns: Column | str, once: bool = True
) -> DataFrame:
    """Read place_id, x, y and ``columns`` for places with a usable point. ``once=False`` skips deduplication."""
    point = col(GEOMETRY)["point"]
    places_table = PLACES._replace(has_copies=once)
    return places_table.read_usable(
        spark, data_dir, get(point, 0).alias("x"), get(point, 1).alias("y"), *columns
    )


def restore_archive_folder(
    spark: SparkSession, data_dir: str, name: str = "archive_files"
) -> str:
    """Restore ``archive_files`` or ``partner_files`` to a folder tree if needed and return its path."""
    return _restore_table_as_folder(spark, data_dir, name, "file_path", "file_bytes")


def restore_text_folder(spark: SparkSession, data_dir: str, name: str) -> str:
    """Restore ``json_files`` or ``csv_files`` to a folder if needed and return its path.

    Restoring fails if a file name starts with ``_`` or ``.``, because Spark's readers would skip that file.
    """
    hidden_file_error = raise_error(
        concat(lit("Spark's readers would skip the file "), "file_name")
    )
    file_name = when(col("file_name").rlike("^[_.]"), hidden_file_error).otherwise(
        col("file_name")
    )
    return _restore_table_as_folder(spark, data_dir, name, file_name, "file_text")


def read_archive_headers(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return one row of header metadata per shapefile set in the archive."""
    return catalog.with_headers(
        catalog.find_sets(spark, restore_archive_folder(spark, data_dir))
    )


def resolve_output_folder(spark: SparkSession, output: str | None, purpose: str) -> str:
    return (
        runtime.qualify_path(spark, output)
        if output
        else runtime.new_temp_folder(spark, purpose)
    )


def rename_source_columns(df: DataFrame) -> DataFrame:
    """Rename the provenance columns to their output names, file_path and rec."""
    return rename_conflicting_columns(df, SOURCE_COLUMNS).withColumnsRenamed(
        {FILE: "file_path", RECORD: "rec"}
    )


def read_with_schema(
    spark: SparkSession, paths: Paths, layer: str | None, schema: str, **options: Any
) -> DataFrame:
    """Read file_path, rec and the columns in ``schema``, without an upfront header scan."""
    return rename_source_columns(
        read_layer(
            spark,
            paths,
            layer,
            schema=f"{FILE} string, {RECORD} bigint, {schema}",
            **options,
        )
    )


def features(
    spark: SparkSession, data_dir: str, layer: Layer, *columns: str, **options: Any
) -> DataFrame:
    """Read file_path, rec and the selected columns of an archive layer, using the layer's expected types."""
    return read_with_schema(
        spark,
        restore_archive_folder(spark, data_dir),
        layer.name,
        layer.schema(*columns),
        **options,
    )


def read_with_inferred_schema(
    spark: SparkSession, paths: Paths, layer: Layer
) -> DataFrame:
    """Read file_path, rec and a layer's expected columns, inferring the read schema from the file headers."""
    target_schema = DataType.fromDDL(
        f"{FILE} string, {RECORD} bigint, {layer.schema()}"
    )
    return rename_source_columns(
        conform_to_schema(
            read_layer(spark, paths, layer.name, columns=target_schema.names),
            target_schema,
        )
    )


def _restore_table_as_folder(
    spark: SparkSession,
    data_dir: str,
    name: str,
    path_column: Column | str,
    content_column: str,
) -> str:
    folder = runtime.qualify_path(spark, f"{data_dir}/{name}")
    if storage.exists(storage.normalize(folder)):
        return folder
    return restore_folder(
        spark, table_path(data_dir, name), path_column, content_column
    )
