"""Jobs that convert the archive to tables, validated tables, compacted sets, GeoJSON, GeoParquet and ZIP files."""

from __future__ import annotations

from datetime import UTC, datetime
from functools import partial, reduce
from urllib.parse import quote

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    concat,
    count,
    greatest,
    inline,
    isnotnull,
    lit,
    nullifzero,
    regexp_extract,
    size,
    when,
    zeroifnull,
)

from mapsheaf import model, runtime
from mapsheaf.functions.geometry import is_usable, vertex_count
from mapsheaf.functions.names import conform_to_schema, extract_partition_value, quoted
from mapsheaf.model import (
    CELLS,
    FAMILY_COLUMNS,
    FILE,
    GEOMETRY,
    POLYLINE,
    RECORD,
    SET_NAME,
)
from mapsheaf.operators.checks import FieldRule, with_violations
from mapsheaf.operators.conversion import convert_archive, get_layer_table
from mapsheaf.plans import inputs
from mapsheaf.plans.inputs import (
    SOURCE_COLUMNS,
    ROADS,
    restore_archive_folder,
    resolve_output_folder,
)
from mapsheaf.sources import catalog, dbf, geoparquet, shp
from mapsheaf.sources.attributes import MAX_FIELD_WIDTH, to_dbf_fields
from mapsheaf.sources.geojson import read_geojson, write_geojson
from mapsheaf.sources.layers import read_layer, read_catalog_layers, write_layer
from mapsheaf.sources.options import DECLARED_ENCODING, WriteOptions
from mapsheaf.sources.packages import read_package_entries, write_packages
from mapsheaf.sources.publication import publishing
from mapsheaf.sources.schema import (
    LENGTH_KEY,
    NAME_KEY,
    attribute_names,
    field_metadata,
    rename_conflicting_columns,
    get_dbf_field,
    get_dbf_field_name,
    virtual_schema,
)

__all__ = [
    "archive_to_tables",
    "feature_quarantine",
    "layer_compaction",
    "layer_transcode",
    "geojson_export",
    "geoparquet_export",
    "sheet_zip_packages",
]

# Maximum UTF-8 bytes per source byte: a half-width kana, or the replacement character for a truncated sequence.
UTF8_EXPANSION_FACTOR = 3


def archive_to_tables(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Convert the archive to one table per layer, and return counts per layer and region from the written tables."""
    tables = convert_archive(
        spark,
        restore_archive_folder(spark, data_dir),
        resolve_output_folder(spark, output, "tables"),
        "region",
    )
    sizes = reduce(
        DataFrame.union,
        (_get_feature_sizes(table.read(), layer) for layer, table in tables.items()),
    )
    sums = [
        F.sum(name).alias(name)
        for name in ("n_features", "n_geometries", "n_vertices", "n_values")
    ]
    set_totals = sizes.groupBy("own_layer", "region", "file_path").agg(*sums)
    return set_totals.groupBy("own_layer", "region").agg(
        count("*").alias("n_sets"), *sums
    )


def feature_quarantine(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Validate all features against their layer's required fields and ranges, and return one row per violation.

    Each layer is written as a table with the partitions ``outcome=clean`` and ``outcome=quarantine``. A
    quarantined feature is stored once, with all its violations in ``faults``.
    """
    folder = resolve_output_folder(spark, output, "checked")
    # Safe to collect: the spec table has one row per specified field, regardless of archive size.
    specs = (
        inputs.table(spark, data_dir, "layer_specs")
        .select("layer_name", *FieldRule._fields)
        .collect()
    )
    headers = runtime.checkpoint(inputs.read_archive_headers(spark, data_dir))

    def validate_layer(layer: str, features: DataFrame) -> DataFrame:
        rules = [FieldRule(*rule) for layer_name, *rule in specs if layer_name == layer]
        validated = inputs.rename_source_columns(
            with_violations(
                rename_conflicting_columns(features, ["faults", "outcome"]),
                rules,
                headers,
            )
        )
        table = get_layer_table(spark, folder, layer, "outcome")
        table.replace(
            validated.withColumn(
                "outcome", when(size("faults") > 0, "quarantine").otherwise("clean")
            )
        )
        quarantined = table.read().where(col("outcome") == "quarantine")
        return quarantined.select(
            *SOURCE_COLUMNS, lit(layer).alias("own_layer"), inline("faults")
        )

    layers = read_catalog_layers(headers, provenance=True, mixedGeometry=True)
    violations = runtime.run_concurrently(
        spark, (partial(validate_layer, *layer) for layer in layers.items())
    )
    return reduce(DataFrame.union, violations).select(
        *SOURCE_COLUMNS, "field_name", "own_layer", "reason", "found_value"
    )


def layer_compaction(
    spark: SparkSession,
    data_dir: str,
    output: str | None = None,
    max_file_bytes: int = WriteOptions.max_file_bytes,
) -> DataFrame:
    """Compact the small road sets into one per region, or several if a file would exceed the limit (256 MB by default).

    Fields keep their DBF type and decimal count and use their maximum width, so no value changes.
    """
    archive = restore_archive_folder(spark, data_dir)
    folder = resolve_output_folder(spark, output, "compacted")
    roads = read_layer(spark, archive, ROADS.name, provenance=True)
    attributes = attribute_names(roads.schema)
    geometry_columns = [*{GEOMETRY}.intersection(roads.columns)]
    fields = to_dbf_fields([roads.schema[name] for name in attributes])
    sizes = _estimate_output_sizes(
        read_layer(
            spark,
            archive,
            ROADS.name,
            schema=roads.select(FILE, *geometry_columns).schema,
        ),
        fields,
    )
    output_df = roads.select(
        *map(quoted, attributes), *geometry_columns, _region_set_name(col(FILE))
    )
    write_layer(
        output_df,
        folder,
        ROADS.name,
        mode="overwrite",
        set_bytes=sizes,
        maxFileBytes=max_file_bytes,
    )

    compacted = read_layer(spark, folder, ROADS.name)
    name_width = (
        compacted.schema["NAME"].metadata[LENGTH_KEY]
        if "NAME" in compacted.columns
        else None
    )
    return conform_to_schema(
        compacted.withColumn("name_width", lit(name_width)),
        f"region int, {ROADS.schema()}, name_width int",
    )


def layer_transcode(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Transcode the points of interest from each set's declared encoding to UTF-8.

    Text fields are widened to avoid truncation. Returns the features read back from the new sets.
    """
    folder = resolve_output_folder(spark, output, "transcoded")
    layer = inputs.POINTS_OF_INTEREST
    points = read_layer(
        spark,
        restore_archive_folder(spark, data_dir),
        layer.name,
        encoding=DECLARED_ENCODING,
    )
    attributes = attribute_names(points.schema)
    for name in attributes:
        field = get_dbf_field(points.schema[name])
        if field.letter == "C":
            width = min(UTF8_EXPANSION_FACTOR * field.width, MAX_FIELD_WIDTH)
            points = points.withMetadata(
                name, {NAME_KEY: field.name, **field_metadata("C", width)}
            )
    partition_columns = [
        name for name in points.columns if name not in (*attributes, GEOMETRY)
    ]
    write_layer(
        points,
        folder,
        layer.name,
        mode="overwrite",
        partition_by=partition_columns,
        encoding="UTF-8",
    )
    transcoded = read_layer(spark, folder, layer.name, encoding=DECLARED_ENCODING)
    return conform_to_schema(
        transcoded, f"region int, edition string, {layer.schema()}"
    )


def geojson_export(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Export the administrative areas as newline-delimited GeoJSON to a new subfolder per run, and read them back."""
    folder = f"{resolve_output_folder(spark, output, 'geojson')}/{datetime.now(UTC):%Y%m%dT%H%M%S%f}"
    areas = read_layer(
        spark,
        restore_archive_folder(spark, data_dir),
        inputs.ADMIN_AREAS.name,
        provenance=True,
    )
    output_df = areas.select(
        FILE, RECORD, *map(quoted, attribute_names(areas.schema)), GEOMETRY
    )
    write_geojson(inputs.rename_source_columns(output_df), folder)
    properties_schema = f"file_path string, rec bigint, {inputs.ADMIN_AREAS.schema('AREA_ID', 'NAME', 'POP')}"
    return read_geojson(spark, folder, properties_schema, model.POLYGON)


def geoparquet_export(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Publish each layer that has geometry as the GeoParquet dataset ``layer-<name>``, and read them all back."""
    folder = resolve_output_folder(spark, output, "geoparquet")
    headers = runtime.checkpoint(inputs.read_archive_headers(spark, data_dir))
    all_layers = read_catalog_layers(
        headers,
        provenance=True,
        mixedGeometry=True,
        dimensions=3,
        encoding=DECLARED_ENCODING,
    )
    layers = {
        layer: inputs.rename_source_columns(df)
        for layer, df in all_layers.items()
        if model.geometry_columns(df.schema)
    }
    datasets = {layer: f"layer-{quote(layer, safe='')}" for layer in layers}
    with publishing(spark, folder) as publication:
        publication.displace_files(".parquet")
        runtime.run_concurrently(
            spark,
            (
                partial(
                    geoparquet.add_dataset, publication, datasets[layer], layers[layer]
                )
                for layer in layers
            ),
        )

    def read_dataset(layer: str) -> DataFrame:
        dataset_df = spark.read.parquet(f"{folder}/{datasets[layer]}")
        name_columns = [
            col(quoted(field.name))
            for field in layers[layer].schema
            if get_dbf_field_name(field) == "NAME"
        ]
        feature_name = coalesce(*name_columns, lit(None)).cast("string")
        return dataset_df.select(
            lit(layer),
            *SOURCE_COLUMNS,
            feature_name,
            F.hex(geoparquet.WKB),
            f"{geoparquet.BBOX}.*",
        )

    bbox_schema = ", ".join(f"{bound} double" for bound in model.BBOX_COLUMNS)
    schema = f"own_layer string, file_path string, rec bigint, NAME string, wkb_hex string, {bbox_schema}"
    layer_dfs = runtime.run_concurrently(
        spark, (partial(read_dataset, layer) for layer in layers)
    )
    return reduce(
        DataFrame.union, layer_dfs, spark.createDataFrame([], schema).limit(0)
    )


def sheet_zip_packages(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Package each sheet's files as one ZIP file, and list the entries with the counts read back from each set."""
    folder = resolve_output_folder(spark, output, "packages")
    package_path = concat(
        regexp_extract("file_path", r"(?s)^(?:.*/)?[^_ .]*", 0), lit(".zip")
    )
    write_packages(
        catalog.find_files(spark, restore_archive_folder(spark, data_dir)),
        package_path,
        folder,
    )

    features = read_layer(
        spark,
        folder,
        schema=virtual_schema(FILE, CELLS, *FAMILY_COLUMNS.values()),
        packages=True,
    )
    n_vertices = coalesce(
        *(
            nullifzero(vertex_count(column, family))
            for family, column in FAMILY_COLUMNS.items()
        )
    )
    non_null_cells = F.filter(
        CELLS,
        lambda cell: ~(
            cell["text"].isNull() & cell["whole"].isNull() & cell["real"].isNull()
        ),
    )
    counts = {
        "n_features": count("*"),
        "n_vertices": F.sum(n_vertices),
        "n_values": F.sum(size(non_null_cells)),
    }
    set_counts = features.groupBy(col(FILE).alias("file_path")).agg(
        *(expr.alias(name) for name, expr in counts.items())
    )
    count_columns = [
        when(col("entry_name").endswith(".dbf"), zeroifnull(name)).alias(name)
        for name in counts
    ]
    entries = read_package_entries(spark, folder).join(set_counts, "file_path", "left")
    return entries.select(
        "package_path", "entry_name", "n_bytes", "sha256", *count_columns
    )


def _estimate_output_sizes(roads: DataFrame, fields: list[dbf.Field]) -> DataFrame:
    """Estimate the size in bytes of the larger of the .dbf and .shp files for each region's output set."""
    record_bytes = lit(0)
    if GEOMETRY in roads.columns:
        line_bytes = shp.line_record_size(
            size(col(GEOMETRY)["lines"]), vertex_count(GEOMETRY, POLYLINE)
        )
        record_bytes = when(is_usable(GEOMETRY, POLYLINE), line_bytes).otherwise(
            shp.NULL_RECORD_BYTES
        )
    dbf_bytes = len(dbf.encode_header(fields, 0) + dbf.END_OF_FILE) + count(
        "*"
    ) * dbf.record_length(fields)
    max_bytes = greatest(dbf_bytes, shp.HEADER_BYTES + F.sum(record_bytes))
    return roads.groupBy(_region_set_name(col(FILE))).agg(max_bytes.alias("n_bytes"))


def _get_feature_sizes(features: DataFrame, layer: str) -> DataFrame:
    def sum_columns(columns: list[Column]) -> Column:
        return sum((coalesce(column.cast("int"), lit(0)) for column in columns), lit(0))

    families = model.geometry_columns(features.schema)
    return features.select(
        lit(layer).alias("own_layer"),
        "region",
        "file_path",
        lit(1).alias("n_features"),
        sum_columns([isnotnull(name) for name in families]).alias("n_geometries"),
        sum_columns(
            [vertex_count(name, family) for name, family in families.items()]
        ).alias("n_vertices"),
        sum_columns(
            [isnotnull(quoted(name)) for name in attribute_names(features.schema)]
        ).alias("n_values"),
    )


def _region_set_name(path: Column) -> Column:
    region = extract_partition_value(path, "region").cast("string")
    return coalesce(concat(lit("region="), region, lit("/R"), region), lit("R")).alias(
        SET_NAME
    )
