"""Archive inventory from file listings and headers: shapefile sets, layers, fields, schema drift and coverage gaps."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_contains,
    bool_or,
    coalesce,
    col,
    collect_set,
    concat,
    count,
    count_if,
    explode,
    inline,
    left,
    length,
    lit,
    map_from_entries,
    map_values,
    map_zip_with,
    nullif,
    posexplode,
    regexp_extract,
    row_number,
    sha2,
    size,
    struct,
    substring_index,
    transform,
    when,
)

from mapsheaf.functions import names
from mapsheaf.model import BBOX_COLUMNS, FILE, GEOMETRY, Z_CODES
from mapsheaf.operators.joins import skew_aware_join
from mapsheaf.plans.inputs import restore_archive_folder, read_archive_headers, table
from mapsheaf.sources import catalog
from mapsheaf.sources.dbf import REAL, TEXT, WHOLE
from mapsheaf.sources.layers import read_layer
from mapsheaf.sources.listing import EXTENSIONS
from mapsheaf.sources.packed import build_packed_catalog

__all__ = [
    "geometry_type_catalog",
    "field_descriptors",
    "layer_schema_inference",
    "layer_listing",
    "spec_conformance",
    "sidecar_audit",
    "archive_damage_scan",
    "sheet_coverage",
]


def geometry_type_catalog(spark: SparkSession, data_dir: str) -> DataFrame:
    """List each shapefile set with its layer, geometry family, record count and header bounding box."""
    return read_archive_headers(spark, data_dir).select(
        "file_path",
        "own_layer",
        "shape_code",
        "family",
        coalesce(col("shape_code").isin(*Z_CODES), lit(False)).alias("has_z"),
        "n_records",
        size("fields").alias("n_fields"),
        *BBOX_COLUMNS,
    )


def field_descriptors(spark: SparkSession, data_dir: str) -> DataFrame:
    """List the field descriptors in each set's DBF header, with the Spark type that each field maps to."""
    headers_df = catalog.with_headers(
        catalog.find_sets(spark, restore_archive_folder(spark, data_dir)),
        with_shapes=False,
    )
    field = col("col")
    return headers_df.select("file_path", posexplode("fields")).select(
        "file_path",
        (col("pos") + 1).alias("ordinal"),
        field["name"].alias("field_name"),
        field["letter"].alias("dbf_type"),
        field["width"].alias("field_length"),
        field["decimals"].alias("decimal_count"),
        _infer_spark_type(field).alias("spark_type"),
        lit(True).alias("is_nullable"),
    )


def layer_schema_inference(spark: SparkSession, data_dir: str) -> DataFrame:
    """Infer each layer's merged schema. A column's position and metadata come from the first set that contains it."""
    field = col("col")
    candidate_fields_df = read_archive_headers(spark, data_dir).select(
        "own_layer", "file_path", posexplode(catalog.candidate_fields())
    )
    column_type = (
        when(field["name"] == GEOMETRY, field["letter"])
        .otherwise(_infer_spark_type(field))
        .alias("kind")
    )
    columns_df = candidate_fields_df.groupBy(
        "own_layer", field["name"].alias("column_name")
    ).agg(
        F.min(struct("file_path", "pos", column_type, field.alias("field"))).alias(
            "first"
        ),
        collect_set(column_type).alias("kinds"),
        count("*").alias("n_sets"),
    )
    is_attribute = col("column_name") != GEOMETRY
    descriptor = when(is_attribute, col("first.field"))
    widened_type = (
        when(~is_attribute, "mixed")
        .when(array_contains("kinds", TEXT), TEXT)
        .otherwise(REAL)
    )
    return columns_df.select(
        "own_layer",
        "column_name",
        row_number()
        .over(Window.partitionBy("own_layer").orderBy("first.file_path", "first.pos"))
        .alias("ordinal"),
        col("first.kind").alias("first_type"),
        when(size("kinds") == 1, col("first.kind"))
        .otherwise(widened_type)
        .alias("read_type"),
        descriptor["width"].cast("bigint").alias("field_length"),
        descriptor["decimals"].cast("bigint").alias("decimal_count"),
        F.ascii(descriptor["letter"]).cast("bigint").alias("field_type"),
        "n_sets",
    )


def layer_listing(spark: SparkSession, data_dir: str) -> DataFrame:
    """Summarize the archive by layer and geometry family, with sizes and the number of distinct field layouts."""
    sets_df = build_packed_catalog(
        table(spark, data_dir, "archive_files").drop("surveyor")
    )
    layouts_df = sets_df.groupBy("own_layer", "family", "fields").agg(
        count("*").alias("n_sets"),
        F.sum("n_records").alias("n_records"),
        (F.sum("dbf_size") + coalesce(F.sum("shp_size"), lit(0))).alias("total_bytes"),
        F.max("modified_at").alias("last_modified"),
    )
    return layouts_df.groupBy("own_layer", "family").agg(
        F.sum("n_sets").alias("n_sets"),
        F.sum("n_records").alias("n_records"),
        count("*").alias("n_layouts"),
        F.sum("total_bytes").alias("total_bytes"),
        F.max("last_modified").alias("last_modified"),
    )


def spec_conformance(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report mismatches between each set's header and its layer specification, along with the set's surveyor."""
    expected_field = struct(
        "field_name",
        _format_field_definition(
            col("dbf_type"), col("field_length"), col("decimal_count")
        ),
    )
    specs_df = (
        table(spark, data_dir, "layer_specs")
        .groupBy(col("layer_name").alias("own_layer"))
        .agg(map_from_entries(collect_set(expected_field)).alias("agreed"))
    )
    actual_fields = transform(
        "fields",
        lambda field: struct(
            field["name"],
            _format_field_definition(
                field["letter"], field["width"], field["decimals"]
            ),
        ),
    )
    sets_df = build_packed_catalog(
        table(spark, data_dir, "archive_files").drop("modified_at"), with_shapes=False
    )
    sets_with_specs_df = sets_df.join(specs_df, "own_layer", "left")

    def build_result(
        name: Column, problem: Column, expected: Column, actual: Column
    ) -> Column:
        return struct(
            name.alias("field_name"),
            problem.alias("problem"),
            expected.alias("expected_def"),
            actual.alias("found_def"),
        )

    def compare_field(name: Column, expected: Column, actual: Column) -> Column:
        problem = (
            when(actual.isNull(), "missing")
            .when(expected.isNull(), "extra")
            .when(
                substring_index(expected, "(", 1) != substring_index(actual, "(", 1),
                "type",
            )
            .when(expected != actual, "size")
        )
        return build_result(name, problem, expected, actual)

    field_results = map_values(
        map_zip_with("agreed", map_from_entries(actual_fields), compare_field)
    )
    unknown_layer_result = array(
        build_result(lit(""), lit("unknown_layer"), lit(None), lit(None))
    )
    results_df = sets_with_specs_df.select(
        "file_path", inline(coalesce(field_results, unknown_layer_result)), "surveyor"
    )
    return results_df.where("problem IS NOT NULL")


def sidecar_audit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Group files by base path and report which components exist, whether the set is read, and what it duplicates."""
    file_name = names.file_name(col("file_path"))
    extension = col("ending")
    content = col("file_bytes")
    files_df = table(spark, data_dir, "archive_files").withColumn(
        "ending", regexp_extract(file_name, r"(?s)\..*", 0)
    )
    base_path = left("file_path", length("file_path") - length(extension))
    fingerprint = when(extension == ".dbf", concat(sha2(content, 256), file_name))
    file_metadata_df = files_df.select(
        base_path.alias("base"),
        extension,
        length(content).alias("size"),
        fingerprint.alias("identity"),
    )
    file_groups_df = file_metadata_df.groupBy("base").agg(
        *(
            bool_or(extension == known_ext).alias(f"has_{known_ext[1:]}")
            for known_ext in EXTENSIONS
        ),
        count_if(~extension.isin(*EXTENSIONS)).alias("n_other"),
        F.sum("size").alias("total_bytes"),
        F.max("identity").alias("identity"),
    )
    originals_df = (
        file_metadata_df.where(extension == ".dbf")
        .groupBy("identity")
        .agg(F.min("base").alias("original"), count("*").alias("n_copies"))
        .where(col("n_copies") > 1)
    )
    status = (
        when(~col("has_dbf"), "unread")
        .when(~col("has_shp"), "attributes_only")
        .when(~col("has_shx"), "no_index")
        .otherwise("complete")
    )
    return skew_aware_join(file_groups_df, originals_df, ["identity"], "left").select(
        *file_groups_df.drop("identity").columns,
        status.alias("verdict"),
        nullif("original", "base").alias("copy_of"),
    )


def archive_damage_scan(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report each set's feature count or integrity error, so that all corrupt sets are found before loading."""
    sets_df = catalog.find_sets(spark, restore_archive_folder(spark, data_dir))
    return catalog.with_integrity_check(sets_df).select(
        "file_path", "n_features", "damage"
    )


def sheet_coverage(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report the coverage status and the set and feature counts for each map sheet and specified layer."""
    folder = restore_archive_folder(spark, data_dir)
    path = col("file_path")
    sheet_id = regexp_extract(names.stem(path), "^Z([0-9]+)", 1).try_cast("bigint")
    sets_df = catalog.find_sets(spark, folder).select(path, lit(1).alias("n_sets"))
    counts_df = (
        read_layer(spark, folder, schema=f"{FILE} string")
        .groupBy(col(FILE).alias("file_path"))
        .count()
        .unionByName(sets_df, allowMissingColumns=True)
        .groupBy(sheet_id.alias("sheet_id"), names.own_layer(path).alias("layer_name"))
        .agg(F.sum("n_sets").alias("n_sets"), F.sum("count").alias("n_features"))
    )

    expected_layers = (
        table(spark, data_dir, "layer_specs").agg(collect_set("layer_name")).scalar()
    )
    sheets_df = table(spark, data_dir, "map_sheets").select(
        "sheet_id", expected_layers.alias("layers")
    )
    expected_df = sheets_df.select("sheet_id", explode("layers").alias("layer_name"))
    status = (
        when(col("n_sets") == 0, "missing")
        .when(col("n_features") == 0, "empty")
        .otherwise("present")
    )
    return (
        expected_df.join(counts_df, ["sheet_id", "layer_name"], "left")
        .fillna(0)
        .withColumn("status", status)
    )


def _infer_spark_type(field: Column) -> Column:
    is_integer = (field["letter"] == "N") & (field["decimals"] == 0)
    return (
        when(is_integer, WHOLE)
        .when(field["letter"].isin("N", "F"), REAL)
        .otherwise(TEXT)
    )


def _format_field_definition(
    dbf_type: Column, width: Column, decimals: Column
) -> Column:
    return concat(
        dbf_type,
        lit("("),
        width.cast("string"),
        lit(","),
        decimals.cast("string"),
        lit(")"),
    )
