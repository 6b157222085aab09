"""Helpers for file paths, column names and schemas."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    col,
    concat_ws,
    instr,
    left,
    length,
    lit,
    regexp_extract,
    replace,
    substr,
    substring_index,
    url_encode,
)
from pyspark.sql.types import DataType, StructType


def file_name(path: Column) -> Column:
    return substring_index(path, "/", -1)


def strip_extension(path: Column) -> Column:
    """Remove the dot and three-letter extension from a path or file name."""
    return left(path, length(path) - 4)


def stem(path: Column) -> Column:
    """Return the file name without its extension, which all files in a shapefile set share."""
    return strip_extension(file_name(path))


def own_layer(path: Column) -> Column:
    """Return the layer name: the part of the stem after the first underscore, or the whole stem if it has none."""
    return substr(stem(path), instr(stem(path), "_") + 1)


def extract_partition_value(path: Column, key: str) -> Column:
    """Extract the integer from a ``<key>=<integer>`` partition folder in a path, or null if there is none."""
    return regexp_extract(path, rf"(?:^|/)\Q{key}\E=(-?[0-9]+)/", 1).try_cast("int")


def partition_folder(column_name: str) -> Column:
    """Build the ``key=value`` partition folder name for a column. Values are URL-encoded and null becomes empty."""
    encoded = replace(
        url_encode(col(quoted(column_name)).cast("string")), lit("+"), lit("%20")
    )
    return concat_ws("", lit(f"{column_name}="), encoded)


def quoted(column_name: str) -> str:
    """Quote a column name with backticks so Spark treats it literally, even if it contains dots."""
    return "`" + column_name.replace("`", "``") + "`"


def conform_to_schema(df: DataFrame, schema: StructType | str) -> DataFrame:
    """Select exactly the columns in ``schema``, casting mismatched types and filling missing columns with null."""
    target_schema = DataType.fromDDL(schema) if isinstance(schema, str) else schema
    source_types = {field.name: field.dataType.simpleString() for field in df.schema}
    columns = []
    for field in target_schema:
        quoted_name = quoted(field.name)
        data_type = field.dataType
        if source_types.get(field.name) == data_type.simpleString():
            columns.append(quoted_name)
        else:
            value = col(quoted_name) if field.name in source_types else lit(None)
            columns.append(
                value.try_cast(data_type).alias(field.name, metadata=field.metadata)
            )
    return df.select(*columns)
