"""Column expressions that format numbers and geometries as text."""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    array,
    array_join,
    array_size,
    coalesce,
    concat,
    instr,
    left,
    length,
    lit,
    lower,
    printf,
    repeat,
    replace,
    rint,
    rpad,
    rtrim,
    sequence,
    substr,
    substring_index,
    transform,
    when,
)

from mapsheaf.functions.building import accepts_name, is_finite, let
from mapsheaf.functions.geometry import polygon_rings
from mapsheaf.model import MULTIPOINT, POINT, POLYGON, POLYLINE

_MAX_SIGNIFICANT_DIGITS = 17


@accepts_name
def plain_number(value: Column) -> Column:
    """Format a double as the shortest decimal string that round-trips, with no exponent or trailing ".0"."""
    magnitude = F.abs(value)
    # The JVM uses scientific notation for magnitudes outside [1e-3, 1e7).
    return (
        when(
            (magnitude < 1e15) & (value == rint(value)),
            value.cast("bigint").cast("string"),
        )
        .when(
            ((magnitude >= 1e-3) & (magnitude < 1e7)) | ~is_finite(value),
            value.cast("string"),
        )
        .when(
            value.isNotNull(),
            concat(
                when(value < 0, "-").otherwise(""),
                let(_format_scientific(magnitude), _scientific_to_decimal),
            ),
        )
    )


@accepts_name
def to_wkt(geometry: Column, family: str) -> Column:
    """Format a geometry as 2D well-known text (WKT). Lines and polygons always use MULTI types; null stays null."""

    def format_vertex(vertex: Column) -> Column:
        return array_join(
            transform(F.slice(vertex, 1, 2), lambda value: plain_number(value)), " "
        )

    def format_path(vertices: Column) -> Column:
        return _format_list(vertices, format_vertex)

    if family == POINT:
        wkt_type = "POINT"
        body = concat(lit("("), format_vertex(geometry["point"]), lit(")"))
    elif family == MULTIPOINT:
        wkt_type = "MULTIPOINT"
        body = _format_list(
            geometry["points"], lambda vertex: format_path(array(vertex))
        )
    elif family == POLYLINE:
        wkt_type = "MULTILINESTRING"
        body = _format_list(geometry["lines"], format_path)
    elif family == POLYGON:
        wkt_type = "MULTIPOLYGON"
        body = _format_list(
            geometry, lambda polygon: _format_list(polygon_rings(polygon), format_path)
        )
    else:
        raise ValueError(f"Unknown geometry family {family!r}")
    return concat(lit(f"{wkt_type} "), body)


def _format_list(items: Column, format_item: Callable[[Column], Column]) -> Column:
    joined = array_join(transform(items, format_item), ", ")
    return when(array_size(items) == 0, "EMPTY").otherwise(
        concat(lit("("), joined, lit(")"))
    )


def _format_scientific(magnitude: Column) -> Column:
    """Format a number in scientific notation, such as "2.5e-04", with the fewest digits that round-trip."""

    def try_precision(acc: Column, precision: Column) -> Column:
        candidate = printf(
            concat(lit("%."), precision.cast("string"), lit("e")), magnitude
        )
        return coalesce(
            acc,
            let(candidate, lambda text: when(text.cast("double") == magnitude, text)),
        )

    shortest = aggregate(
        sequence(lit(0), lit(_MAX_SIGNIFICANT_DIGITS - 1)),
        lit(None).cast("string"),
        try_precision,
    )
    # Older JVMs sometimes emit an extra digit, but output of up to 15 digits is always the shortest.
    jvm_text = lower(magnitude.cast("string"))
    return when(
        (instr(jvm_text, "e") <= 17) & (magnitude > 1e-300), jvm_text
    ).otherwise(shortest)


def _scientific_to_decimal(scientific: Column) -> Column:
    digits = rtrim(replace(substring_index(scientific, "e", 1), lit(".")), lit("0"))
    decimal_pos = substring_index(scientific, "e", -1).cast("int") + 1
    return (
        when(
            decimal_pos <= 0, concat(lit("0."), repeat(lit("0"), -decimal_pos), digits)
        )
        .when(decimal_pos >= length(digits), rpad(digits, decimal_pos, "0"))
        .otherwise(
            concat(left(digits, decimal_pos), lit("."), substr(digits, decimal_pos + 1))
        )
    )
