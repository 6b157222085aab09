"""Reprojection of layers to longitude and latitude, and vector tile export for web maps."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import (
    array,
    coalesce,
    col,
    concat,
    concat_ws,
    get,
    isnotnull,
    length,
    lit,
    posexplode_outer,
    shiftrightunsigned,
    split,
    transform,
    when,
    xxhash64,
    zeroifnull,
)

from mapsheaf import runtime
from mapsheaf.functions.geometry import paths, polygon_rings
from mapsheaf.functions.names import own_layer
from mapsheaf.model import CELLS, FAMILY_COLUMNS, FILE, POLYGON, PROJECTION, RECORD
from mapsheaf.operators.reprojection import reproject_sets, to_longitude_latitude
from mapsheaf.operators.tiling import TILE_KEY, assemble_tiles, clip_to_tiles
from mapsheaf.plans.inputs import (
    ADMIN_AREAS,
    restore_archive_folder,
    resolve_output_folder,
)
from mapsheaf.sources import catalog
from mapsheaf.sources.layers import read_layer
from mapsheaf.sources.options import DECLARED_ENCODING
from mapsheaf.sources.packed import write_files
from mapsheaf.sources.prj import WGS_84
from mapsheaf.sources.schema import virtual_schema
from mapsheaf.sources.tables import StoredTable

__all__ = ["layer_reproject", "vector_tile_export"]

# A local grid is not georeferenced. Unless the caller overrides it, the archive's grid is assumed
# to be a transverse Mercator in kilometres with its origin at 10 degrees east, 45 degrees north.
LOCAL_GRID = (
    f'PROJCS["Local grid",{WGS_84},PROJECTION["Transverse_Mercator"],'
    'PARAMETER["Central_Meridian",10.0],PARAMETER["Latitude_Of_Origin",45.0],UNIT["Kilometer",1000.0]]'
)
# The CRS of the whole archive. Only the administrative layer declares it in a .prj.
ARCHIVE_CRS = 'LOCAL_CS["Archive",UNIT["Kilometer",1000.0]]'
ZOOMS = range(8, 13)

# Web map clients store feature IDs as doubles, which have 53 bits of integer precision.
_ID_BITS = 53


def layer_reproject(
    spark: SparkSession,
    data_dir: str,
    output: str | None = None,
    local_grid: str = LOCAL_GRID,
    fallback: str | None = None,
) -> DataFrame:
    """Reproject the partner sets and administrative areas to WGS 84 degrees and return the reprojected vertices.

    Each set is converted from the CRS in its .prj and written to the same relative path under ``sets/<table>``.
    ``local_grid`` georeferences local CRSs. Without a ``fallback``, sets with an unknown CRS go to the
    ``quarantine`` table. A feature without geometry yields one row with piece, ring and vertex numbers of 0.
    """
    output_dir = resolve_output_folder(spark, output, "geographic")

    def find_table_sets(table: str, layer: str | None) -> DataFrame:
        table_sets = catalog.find_sets(
            spark, restore_archive_folder(spark, data_dir, table), layer
        )
        return table_sets.withColumn("file_path", concat(lit(f"{table}/"), "file_path"))

    sets = find_table_sets("partner_files", None).union(
        find_table_sets("archive_files", ADMIN_AREAS.name)
    )
    StoredTable(spark, f"{output_dir}/quarantine").replace(
        reproject_sets(sets, f"{output_dir}/sets", local_grid, fallback)
    )

    schema = virtual_schema(FILE, RECORD, *FAMILY_COLUMNS.values()).add(
        "NAME", "string"
    )
    geometry_parts = [
        (
            transform(column, polygon_rings)
            if family == POLYGON
            else when(
                isnotnull(column),
                transform(paths(col(column), family), lambda path: array(path)),
            )
        )
        for family, column in FAMILY_COLUMNS.items()
    ]
    feature_columns = [FILE, RECORD, "NAME"]
    path_parts = split(FILE, "/", 2)
    return (
        read_layer(spark, f"{output_dir}/sets", schema=schema, dimensions=3)
        .select(
            *feature_columns,
            posexplode_outer(coalesce(*geometry_parts)).alias("piece", "rings"),
        )
        .select(
            *feature_columns, "piece", posexplode_outer("rings").alias("ring", "path")
        )
        .select(
            *feature_columns,
            "piece",
            "ring",
            posexplode_outer("path").alias("position", "vertex"),
        )
        .select(
            path_parts[0].alias("source_table"),
            path_parts[1].alias("file_path"),
            col(RECORD).alias("rec"),
            zeroifnull(col("piece") + 1).alias("piece_no"),
            zeroifnull("ring").alias("ring_no"),
            zeroifnull(col("position") + 1).alias("vertex_no"),
            "NAME",
            *(
                get("vertex", axis).alias(name)
                for axis, name in enumerate(("lon", "lat", "z"))
            ),
        )
    )


def vector_tile_export(
    spark: SparkSession,
    data_dir: str,
    output: str | None = None,
    local_grid: str = LOCAL_GRID,
) -> DataFrame:
    """Export every layer with geometry to ``tiles/<z>/<x>/<y>.mvt`` and to ``table``, and return the tile index.

    Each feature keeps all its attributes, decoded with its set's declared encoding, and has the same ID in every tile.
    """
    output_dir = resolve_output_folder(spark, output, "tiles")
    schema = virtual_schema(FILE, RECORD, PROJECTION, CELLS, *FAMILY_COLUMNS.values())
    archived = read_layer(
        spark,
        restore_archive_folder(spark, data_dir),
        schema=schema,
        encoding=DECLARED_ENCODING,
    )
    features = to_longitude_latitude(
        archived, col(PROJECTION), local_grid, fallback=ARCHIVE_CRS
    ).select(
        own_layer(col(FILE)).alias("layer"),
        shiftrightunsigned(xxhash64(FILE, RECORD), 64 - _ID_BITS).alias("id"),
        transform(CELLS, lambda cell: cell.dropFields("kind", "stored")).alias(
            "attributes"
        ),
        *FAMILY_COLUMNS.values(),
    )
    tile_table = StoredTable(spark, f"{output_dir}/table")
    with runtime.defaults(spark, runtime.SMALL_BATCH_CONF):
        tile_table.replace(assemble_tiles(clip_to_tiles(features, ZOOMS)))
    write_files(
        tile_table.read().select(
            concat(concat_ws("/", *TILE_KEY), lit(".mvt")), "tile"
        ),
        f"{output_dir}/tiles",
    )
    return tile_table.read().withColumn("n_bytes", length("tile")).drop("tile")
