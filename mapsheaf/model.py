"""Column names and types shared by every part of the library."""

from __future__ import annotations

from pyspark.sql.types import (
    ArrayType,
    BooleanType,
    DataType,
    DoubleType,
    IntegerType,
    LongType,
    StringType,
    StructField,
    StructType,
)

POINT = "point"
MULTIPOINT = "multipoint"
POLYLINE = "polyline"
POLYGON = "polygon"
NO_FAMILY = "none"

# Shapefile type codes for 2D shapes. A Z variant adds 10 and an M variant adds 20.
SHAPE_CODES = {POINT: 1, POLYLINE: 3, POLYGON: 5, MULTIPOINT: 8}
Z_CODE_OFFSET = 10
M_CODE_OFFSET = 20
Z_CODES = tuple(code + Z_CODE_OFFSET for code in SHAPE_CODES.values())

_VERTEX_TYPE = ArrayType(DoubleType(), False)
_PATH_TYPE = ArrayType(_VERTEX_TYPE, False)
_PATHS_TYPE = ArrayType(_PATH_TYPE, False)

# The type of the geometry column for each family. A vertex is [x, y] or [x, y, z]. Struct fields
# are nullable because Arrow can't represent a null geometry with non-nullable fields.
GEOMETRY_TYPES: dict[str, DataType] = {
    POINT: StructType([StructField("point", _VERTEX_TYPE)]),
    MULTIPOINT: StructType([StructField("points", _PATH_TYPE)]),
    POLYLINE: StructType([StructField("lines", _PATHS_TYPE)]),
    POLYGON: ArrayType(
        StructType(
            [StructField("shell", _PATH_TYPE), StructField("holes", _PATHS_TYPE)]
        ),
        False,
    ),
}

GEOMETRY = "__geometry__"
FILE = "__file__"
RECORD = "__record__"
FEATURE_ID = "__fid__"
CHARSET = "__charset__"
PROJECTION = "__prj__"
SHAPE_CODE = "__shape_code__"
DELETED = "__deleted__"
CELLS = "__cells__"
SET_NAME = "__set__"

# One geometry column per family, for mixed-geometry reads; at most one is non-null per feature.
FAMILY_COLUMNS = {family: f"__{family}__" for family in GEOMETRY_TYPES}
GEOMETRY_COLUMNS = (GEOMETRY, *FAMILY_COLUMNS.values())

BBOX_COLUMNS = ("x_min", "y_min", "x_max", "y_max")

# One attribute value of a feature, typed by its own shapefile's header: the field name, its Spark type
# name, the trimmed raw text, and the decoded value in the struct field that matches the type.
CELL_TYPE = StructType(
    [
        StructField("name", StringType()),
        StructField("kind", StringType()),
        StructField("stored", StringType()),
        StructField("whole", LongType()),
        StructField("real", DoubleType()),
        StructField("text", StringType()),
    ]
)

# Virtual columns aren't stored in any file; the scan populates them when the read schema includes them.
VIRTUAL_COLUMN_TYPES: dict[str, DataType] = {
    FILE: StringType(),
    RECORD: LongType(),
    FEATURE_ID: StringType(),
    CHARSET: StringType(),
    PROJECTION: StringType(),
    SHAPE_CODE: IntegerType(),
    DELETED: BooleanType(),
    CELLS: ArrayType(CELL_TYPE),
    **{column: GEOMETRY_TYPES[family] for family, column in FAMILY_COLUMNS.items()},
}


class CorruptFileError(ValueError):
    """Raised when a .dbf or .shp file is malformed, or when their record counts differ."""


def family_to_shape_codes(family: str) -> tuple[int, int, int]:
    """Return the 2D, Z and M shape codes of a geometry family."""
    code = SHAPE_CODES[family]
    return code, code + Z_CODE_OFFSET, code + M_CODE_OFFSET


def shape_code_to_family(code: int | None) -> str:
    """Return the geometry family of a shape code, or ``NO_FAMILY`` for null shapes, multipatches and unknown codes."""
    return next(
        (family for family in SHAPE_CODES if code in family_to_shape_codes(family)),
        NO_FAMILY,
    )


def data_type_to_family(data_type: DataType) -> str:
    """Return the geometry family of a column's data type, ignoring nullability."""
    for family, expected in GEOMETRY_TYPES.items():
        if data_type.simpleString() == expected.simpleString():
            return family
    raise TypeError(f"{data_type.simpleString()} is not a geometry type")


def geometry_columns(schema: StructType) -> dict[str, str]:
    """Map each geometry column in a schema to its geometry family."""
    return {
        column.name: data_type_to_family(column.dataType)
        for column in schema
        if column.name in GEOMETRY_COLUMNS
    }
