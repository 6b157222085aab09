"""Readers for folders of JSON Lines and CSV files, using Spark's built-in data sources."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import (
    coalesce,
    col,
    concat,
    forall,
    from_json,
    get,
    lit,
    replace,
    schema_of_variant,
    size,
    struct,
    url_decode,
    when,
    xxhash64,
)
from pyspark.sql.types import (
    ArrayType,
    DataType,
    LongType,
    StringType,
    StructField,
    StructType,
    VariantType,
)

from mapsheaf import runtime

_CORRUPT_RECORD_COLUMN = "__corrupt__"
_STRICT_JSON_OPTIONS = {
    "allowSingleQuotes": "false",
    "allowNonNumericNumbers": "false",
    "columnNameOfCorruptRecord": _CORRUPT_RECORD_COLUMN,
}


def read_csv_folder(
    spark: SparkSession, folder: str, **options: str | bool
) -> DataFrame:
    """Return ``file_name`` and one string column per header field. Short rows are null-padded; long rows are truncated."""
    with runtime.defaults(spark, runtime.get_listing_conf(spark)):
        return (
            spark.read.options(header=True, **options)
            .csv(folder)
            .select(_decoded_file_name(), "*")
        )


def infer_json_schema(
    spark: SparkSession, folder: str, fields_ddl: str | None = None
) -> StructType:
    """Infer a schema from all lines in a folder. Keys are case-sensitive, and all-null fields are dropped.

    If ``fields_ddl`` is given, the schema contains exactly those fields. Their declared types are used only where no
    type can be inferred from the data.
    """
    case_sensitive_spark = spark.newSession()
    for name, value in {
        "spark.sql.caseSensitive": "true",
        **runtime.get_listing_conf(spark),
    }.items():
        case_sensitive_spark.conf.set(name, value)
    with runtime.activated(case_sensitive_spark):
        inferred_schema = (
            case_sensitive_spark.read.options(
                dropFieldIfAllNull=True, **_STRICT_JSON_OPTIONS
            )
            .json(folder)
            .schema
        )
    inferred_fields = {
        field.name: field
        for field in inferred_schema
        if field.name != _CORRUPT_RECORD_COLUMN
    }
    fields = DataType.fromDDL(fields_ddl) if fields_ddl else inferred_fields.values()
    return StructType([inferred_fields.get(field.name, field) for field in fields])


def read_json_lines(spark: SparkSession, folder: str, schema: StructType) -> DataFrame:
    """Return one row per non-blank line, with columns ``file_name``, ``line``, ``parsed`` and ``fits``.

    ``parsed`` is null unless the line is exactly one JSON object. ``fits`` also requires that each
    value has its declared type, and that arrays with non-nullable elements contain no nulls. Spark's
    JSON source alone would accept trailing text, explode an array into several rows, coerce any
    value to a string and ignore declared nullability.
    """
    lines_df = spark.read.text(folder).select(
        _decoded_file_name(), col("value").alias("line")
    )
    line, checksum = col("line"), xxhash64("line")
    # Wrap the line in an envelope with a trailing checksum, which the parser only reaches after a complete value.
    envelope = concat(
        lit('{"values": ['), line, lit('], "seal": '), checksum.cast("string"), lit("}")
    )
    parse_schema = StructType(
        [StructField(field.name, _get_parse_type(field.dataType)) for field in schema]
    )
    envelope_schema = (
        StructType()
        .add("values", ArrayType(parse_schema))
        .add("seal", LongType())
        .add(_CORRUPT_RECORD_COLUMN, StringType())
    )
    parsed_df = lines_df.where(line.rlike(r"\S")).withColumn(
        "envelope", from_json(envelope, envelope_schema, _STRICT_JSON_OPTIONS)
    )

    values = col("envelope.values")
    is_object = (
        (col("envelope.seal") == checksum) & (size(values) == 1) & line.rlike(r"^\s*\{")
    )
    matches_schema = is_object & col("envelope")[_CORRUPT_RECORD_COLUMN].isNull()
    field_columns = []
    for field in schema:
        value = get(values, 0)[field.name]
        if field.dataType == StringType():
            matches_schema &= value.isNull() | schema_of_variant(value).isin(
                "STRING", "VOID"
            )
            value = value.cast("string")
        elif isinstance(field.dataType, ArrayType):
            matches_schema &= value.isNull() | _has_no_forbidden_nulls(
                value, field.dataType
            )
        field_columns.append(value.alias(field.name))
    parsed = when(is_object, struct(*field_columns))
    return parsed_df.select(
        "file_name",
        "line",
        parsed.alias("parsed"),
        coalesce(matches_schema, lit(False)).alias("fits"),
    )


def _get_parse_type(declared_type: DataType) -> DataType:
    """Return the type to parse a field as. Strings are parsed as variants, which preserve the original JSON type."""
    return VariantType() if declared_type == StringType() else declared_type


def _has_no_forbidden_nulls(values: Column, array_type: ArrayType) -> Column:
    def is_valid_element(element: Column) -> Column:
        is_nested = isinstance(array_type.elementType, ArrayType)
        children_valid = (
            _has_no_forbidden_nulls(element, array_type.elementType)
            if is_nested
            else lit(True)
        )
        return when(element.isNull(), array_type.containsNull).otherwise(children_valid)

    return forall(values, is_valid_element)


def _decoded_file_name() -> Column:
    """Return the URL-decoded file name. Spark percent-encodes the name but leaves plus signs unescaped."""
    return url_decode(replace(col("_metadata.file_name"), lit("+"), lit("%2B"))).alias(
        "file_name"
    )
