"""Merge shapefile headers into a single Spark schema and validate user-specified read schemas."""

from __future__ import annotations

import re
from collections.abc import Iterable, Mapping, Sequence

from pyspark.sql import DataFrame
from pyspark.sql.types import (
    ArrayType,
    DataType,
    DoubleType,
    FloatType,
    IntegerType,
    LongType,
    StringType,
    StructField,
    StructType,
)

from mapsheaf import model
from mapsheaf.model import (
    CELLS,
    DELETED,
    FEATURE_ID,
    FILE,
    GEOMETRY,
    PROJECTION,
    RECORD,
    VIRTUAL_COLUMN_TYPES,
)
from mapsheaf.sources.dbf import REAL, TEXT, WHOLE, Field
from mapsheaf.sources.options import ReadOptions

NO_SETS_MESSAGE = "No dbf file found"
INTEGER_PARTITION_PATTERN = r"-?[0-9]{1,9}"

# Metadata keys for an attribute column's width, decimal count and .dbf type letter (as a character code).
LENGTH_KEY = "fieldLength"
DECIMALS_KEY = "decimalCount"
TYPE_KEY = "fieldType"
# Present when definitions differ across sets: a widened definition such as "C(60,0)" that fits all values.
WIDENED_KEY = "widenedField"
# Present when a column had to be renamed: the original .dbf field name.
NAME_KEY = "fieldName"

_SPARK_TYPES = {WHOLE: LongType(), REAL: DoubleType(), TEXT: StringType()}
_READABLE_TYPES = (StringType(), LongType(), IntegerType(), DoubleType(), FloatType())
_MAX_REAL_WIDTH = 24


def geometry_pseudo_field(family: str) -> Field:
    """Represent the geometry column as a pseudo-field whose type letter is the geometry family."""
    return Field(GEOMETRY, family, 0, 0)


def merge_schema(
    field_sources: Iterable[tuple[Field, str]],
    partition_columns: Mapping[str, DataType],
    options: ReadOptions,
) -> StructType:
    """Merge field definitions into the read schema.

    ``field_sources`` lists the distinct field definitions in order of first occurrence, each with the first
    file that contains it. The first definition of a name determines the column's position and metadata; its
    type is widened to fit all definitions. Partition columns and any requested virtual columns are appended.
    """
    definitions: dict[str, dict[Field, str]] = {}
    for field, file_path in field_sources:
        definitions.setdefault(field.name, {})[field] = file_path
    if not options.geometry:
        definitions.pop(GEOMETRY, None)

    selected_names = (
        [*definitions, *partition_columns]
        if options.columns is None
        else list(options.columns)
    )
    selected_names += [FILE, RECORD] * options.provenance + [
        FEATURE_ID
    ] * options.feature_id
    selected_names += [PROJECTION] * options.projection + [
        DELETED
    ] * options.include_deleted
    extra_column_types = {**partition_columns, **VIRTUAL_COLUMN_TYPES}
    used_names = {name.lower() for name in selected_names if name in extra_column_types}
    columns = []
    for name in dict.fromkeys(selected_names):
        if name in extra_column_types:
            columns.append(StructField(name, extra_column_types[name]))
        elif name == GEOMETRY and name in definitions:
            columns += _geometry_columns(definitions[name], options.mixed_geometry)
        elif name in definitions:
            columns.append(
                _deduplicate_column_name(
                    _attribute_column(list(definitions[name])), used_names
                )
            )
    return StructType(columns)


def virtual_schema(*names: str) -> StructType:
    """Build a read schema from the given virtual column names."""
    return StructType([StructField(name, VIRTUAL_COLUMN_TYPES[name]) for name in names])


def infer_partition_columns(
    partitions: Iterable[Mapping[str, str | None]],
) -> dict[str, DataType]:
    """Infer each partition column's type: integer if all its non-null values are integers, otherwise string."""
    all_integers: dict[str, bool] = {}
    for partition_values in partitions:
        for key, value in partition_values.items():
            is_integer = (
                value is None
                or re.fullmatch(INTEGER_PARTITION_PATTERN, value) is not None
            )
            all_integers[key] = all_integers.get(key, True) and is_integer
    return {
        key: IntegerType() if is_integer else StringType()
        for key, is_integer in all_integers.items()
    }


def field_metadata(letter: str, width: int, decimals: int = 0) -> dict[str, int]:
    """Build column metadata that tells the writer to use this .dbf field definition."""
    return {LENGTH_KEY: width, DECIMALS_KEY: decimals, TYPE_KEY: ord(letter)}


def attribute_names(schema: StructType) -> list[str]:
    """Return the names of the columns in an inferred schema that map to .dbf fields."""
    return [column.name for column in schema if TYPE_KEY in column.metadata]


def rename_conflicting_columns(df: DataFrame, new_names: Sequence[str]) -> DataFrame:
    """Rename columns that collide with ``new_names``, preserving their .dbf field names in metadata."""
    reserved_names = {name.lower() for name in new_names}
    used_names = reserved_names | {name.lower() for name in df.columns}
    for column in df.schema:
        if column.name.lower() in reserved_names:
            renamed = _deduplicate_column_name(column, used_names)
            df = df.withColumnRenamed(column.name, renamed.name).withMetadata(
                renamed.name, renamed.metadata
            )
    return df


def get_dbf_field_name(column: StructField) -> str:
    """Return the name of the .dbf field that a column is read from and written to."""
    return column.metadata.get(NAME_KEY, column.name)


def get_dbf_field(column: StructField) -> Field | None:
    """Return the .dbf field definition that a column's metadata specifies for the writer, if any."""
    metadata = column.metadata
    if WIDENED_KEY in metadata:
        definition = metadata[WIDENED_KEY]
        return Field(
            get_dbf_field_name(column),
            definition[0],
            *map(int, definition[2:-1].split(",")),
        )
    if TYPE_KEY in metadata and LENGTH_KEY in metadata:
        letter = chr(metadata[TYPE_KEY])
        return Field(
            get_dbf_field_name(column),
            letter,
            metadata[LENGTH_KEY],
            metadata.get(DECIMALS_KEY, 0),
        )
    return None


def validate_read_schema(schema: StructType) -> None:
    """Raise ``TypeError`` if a user-specified schema has a column type that the reader doesn't support."""
    for column in schema:
        name, data_type = column.name, column.dataType
        if name == GEOMETRY:
            is_supported = model.data_type_to_family(data_type) is not None
        elif name == CELLS:
            cell_type = (
                data_type.elementType if isinstance(data_type, ArrayType) else None
            )
            is_supported = isinstance(cell_type, StructType) and all(
                field in model.CELL_TYPE for field in cell_type
            )
        elif name in VIRTUAL_COLUMN_TYPES:
            is_supported = (
                data_type.simpleString() == VIRTUAL_COLUMN_TYPES[name].simpleString()
            )
        else:
            is_supported = data_type in _READABLE_TYPES
        if not is_supported:
            raise TypeError(f"Cannot read column {name} as {data_type.simpleString()}")


def _deduplicate_column_name(column: StructField, used_names: set[str]) -> StructField:
    """Add a numeric suffix if the name is in ``used_names`` (lowercase, since Spark is case-insensitive)."""
    name, suffix = column.name, 1
    while name.lower() in used_names:
        suffix += 1
        name = f"{column.name}_{suffix}"
    used_names.add(name.lower())
    if name == column.name:
        return column
    return StructField(
        name,
        column.dataType,
        metadata={**column.metadata, NAME_KEY: get_dbf_field_name(column)},
    )


def _geometry_columns(
    definitions: Mapping[Field, str], allow_mixed: bool
) -> list[StructField]:
    families = [(field.letter, file_path) for field, file_path in definitions.items()]
    if len(families) == 1:
        return [StructField(GEOMETRY, model.GEOMETRY_TYPES[families[0][0]])]
    if not allow_mixed:
        examples = " and ".join(
            f"{family} in {file_path}" for family, file_path in families[:2]
        )
        raise ValueError(f"Cannot read geometry of mixed families: {examples}")
    return [
        StructField(model.FAMILY_COLUMNS[family], model.GEOMETRY_TYPES[family])
        for family, _ in families
    ]


def _attribute_column(definitions: Sequence[Field]) -> StructField:
    first = definitions[0]
    widened = _widen_field(definitions)
    metadata = field_metadata(first.letter, first.width, first.decimals)
    if widened != first:
        metadata[WIDENED_KEY] = f"{widened.letter}({widened.width},{widened.decimals})"
    return StructField(first.name, _SPARK_TYPES[widened.kind], metadata=metadata)


def _widen_field(definitions: Sequence[Field]) -> Field:
    width = max(field.width for field in definitions)
    kinds = {field.kind for field in definitions}
    if TEXT in kinds and len({field.letter for field in definitions}) > 1:
        # Decoded dates, booleans and floats can be longer as strings than their stored field width.
        needs_extra_width = any(
            field.kind == REAL or field.letter in "DL" for field in definitions
        )
        return Field(
            definitions[0].name, "C", max(width, _MAX_REAL_WIDTH * needs_extra_width), 0
        )
    base_field = next(
        (field for field in definitions if field.kind == REAL), definitions[0]
    )
    return base_field._replace(width=width)
