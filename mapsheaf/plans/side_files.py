"""Jobs that read the JSON and CSV files accompanying the map data."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import btrim, col, lit, struct, when
from pyspark.sql.types import ArrayType, IntegerType, StringType, StructType

from mapsheaf.functions.geometry import point
from mapsheaf.functions.names import conform_to_schema
from mapsheaf.model import GEOMETRY
from mapsheaf.plans.inputs import resolve_output_folder, restore_text_folder
from mapsheaf.sources.layers import read_layer, write_layer
from mapsheaf.sources.tables import StoredTable
from mapsheaf.sources.text import infer_json_schema, read_csv_folder, read_json_lines

__all__ = [
    "json_read_inferred",
    "json_read_declared",
    "csv_folder_read",
    "csv_to_point_layer",
]

# Expected schema of the JSON lines. Arrays must not contain nulls.
JSON_SCHEMA = (
    StructType()
    .add("key-a", IntegerType())
    .add(
        "key-b",
        ArrayType(ArrayType(IntegerType(), containsNull=False), containsNull=False),
    )
    .add("key-c", StringType())
)
ADDRESS_COLUMNS = ("address_id", "area_id", "label", "households", "x", "y")


def json_read_inferred(spark: SparkSession, data_dir: str) -> DataFrame:
    """Read all JSON lines with an inferred schema, keeping malformed lines in ``bad_line``."""
    json_dir = restore_text_folder(spark, data_dir, "json_files")
    keys_ddl = (
        "`key-a` bigint, `key-b` array<array<bigint>>, `key-c` string, `key-d` double"
    )
    lines = read_json_lines(
        spark, json_dir, infer_json_schema(spark, json_dir, keys_ddl)
    )
    return lines.select(
        "file_name",
        *_json_value_columns("abcd"),
        when(col("parsed").isNull(), col("line")).alias("bad_line"),
    )


def json_read_declared(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Return the JSON lines that conform to ``JSON_SCHEMA`` and write the rest to the ``quarantine`` table."""
    lines = read_json_lines(
        spark, restore_text_folder(spark, data_dir, "json_files"), JSON_SCHEMA
    )
    quarantine_table = StoredTable(
        spark, f"{resolve_output_folder(spark, output, 'json')}/quarantine"
    )
    quarantine_table.replace(lines.where(~col("fits")).select("file_name", "line"))
    return lines.where("fits").select("file_name", *_json_value_columns("abc"))


def csv_folder_read(spark: SparkSession, data_dir: str) -> DataFrame:
    """Read the address CSV files into one DataFrame of raw string columns."""
    return _read_address_lines(spark, data_dir)


def csv_to_point_layer(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Publish addresses as the point layer ADDRESS. Rows without a valid id or position go to ``quarantine``."""
    output_dir = resolve_output_folder(spark, output, "addresses")
    addresses = parse_addresses(spark, data_dir)
    is_valid = (
        col("address_id").isNotNull() & col("x").isNotNull() & col("y").isNotNull()
    )
    StoredTable(spark, f"{output_dir}/quarantine").replace(
        addresses.where(~is_valid).select("written.*")
    )
    numeric_fields = [
        col(name).alias(name.upper())
        for name in ("address_id", "area_id", "households")
    ]
    write_layer(
        addresses.where(is_valid).select(
            *numeric_fields, point(col("x"), col("y")).alias(GEOMETRY)
        ),
        f"{output_dir}/layer",
        "ADDRESS",
        mode="overwrite",
    )
    return read_layer(spark, f"{output_dir}/layer", "ADDRESS")


def parse_addresses(spark: SparkSession, data_dir: str) -> DataFrame:
    """Parse the numeric address columns (null if malformed), keeping the raw row in the ``written`` struct."""

    def parse_number(name: str, pattern: str, data_type: str) -> Column:
        trimmed = btrim(name, lit(' "'))
        return when(trimmed.rlike(rf"^{pattern}\z"), trimmed.cast(data_type)).alias(
            name
        )

    return _read_address_lines(spark, data_dir).select(
        *(
            parse_number(name, "[0-9]{1,18}", "bigint")
            for name in ("address_id", "area_id", "households")
        ),
        *(parse_number(name, r"-?[0-9]+(\.[0-9]+)?", "double") for name in ("x", "y")),
        struct("*").alias("written"),
    )


def _read_address_lines(spark: SparkSession, data_dir: str) -> DataFrame:
    lines = read_csv_folder(spark, restore_text_folder(spark, data_dir, "csv_files"))
    return conform_to_schema(
        lines, ", ".join(f"{name} string" for name in ("file_name", *ADDRESS_COLUMNS))
    )


def _json_value_columns(key_suffixes: str) -> list[Column]:
    return [
        col("parsed")[f"key-{suffix}"].alias(f"key_{suffix}") for suffix in key_suffixes
    ]
