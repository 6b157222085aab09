"""Helpers for asserting on DataFrame results and formatting expected values to match them."""

import math
from collections import defaultdict
from decimal import Decimal

from pyspark.sql.types import DataType

from tests.support import plane

POINT = "struct<point:array<double>>"
MULTIPOINT = "struct<points:array<array<double>>>"
LINES_TYPE = "struct<lines:array<array<array<double>>>>"
POLYGONS_TYPE = (
    "array<struct<shell:array<array<double>>,holes:array<array<array<double>>>>>"
)


def rows(df, schema=None):
    """Collect rows as tuples of Python values, first checking column names and types against ``schema`` if given."""
    if schema:
        assert (
            df.schema.simpleString() == DataType.fromDDL(schema).simpleString()
        ), df.schema.simpleString()
    return list(zip(*(column.to_pylist() for column in df.toArrow().columns)))


def check(df, schema, expected, tolerance=0.0):
    """Assert that the DataFrame has exactly the expected rows, in any order; floats may differ by ``tolerance``."""
    assert_rows_equal(rows(df, schema), expected, tolerance)


def assert_rows_equal(actual, expected, tolerance=0.0):
    def sort_key(row):
        return [
            repr(_normalize_value(value))
            for value in row
            if not (tolerance and isinstance(value, float))
        ]

    actual = sorted(actual, key=sort_key)
    expected = sorted(expected, key=sort_key)
    for actual_row, expected_row in zip(actual, expected):
        assert _values_equal(
            actual_row, expected_row, tolerance
        ), f"found {actual_row}\nexpected {expected_row}\n({len(actual)} and {len(expected)} rows)"
    assert len(actual) == len(
        expected
    ), f"found {len(actual)} rows, expected {len(expected)}"


def group_by(items, key):
    groups = defaultdict(list)
    for item in items:
        groups[key(item)].append(item)
    return groups


def known(values):
    return [value for value in values if value is not None]


def mean(values):
    return sum(values) / len(values) if values else None


def text(value):
    if isinstance(value, float):
        return f"{Decimal(repr(value + 0.0)).normalize():f}"
    return (
        wkt(value)
        if isinstance(value, (list, dict))
        else None if value is None else str(value)
    )


def wkt(geometry):
    def format_coordinates(items):
        if items and isinstance(items[0], float):
            return f"{text(items[0])} {text(items[1])}"
        return f"({', '.join(map(format_coordinates, items))})" if items else "EMPTY"

    if isinstance(geometry, list):
        return "MULTIPOLYGON " + format_coordinates(
            [plane.paths([part]) for part in geometry]
        )
    if "lines" in geometry:
        return "MULTILINESTRING " + format_coordinates(geometry["lines"])
    if "points" in geometry:
        return "MULTIPOINT " + format_coordinates(
            [[point] for point in geometry["points"]]
        )
    return "POINT " + format_coordinates([geometry["point"]])


def _normalize_value(value):
    if isinstance(value, (dict, list, tuple)):
        return [
            _normalize_value(item)
            for item in (value.values() if isinstance(value, dict) else value)
        ]
    return (
        value.timestamp()
        if hasattr(value, "timestamp")
        else value + 0.0 if isinstance(value, float) else value
    )


def _values_equal(left, right, tolerance):
    if isinstance(left, float) and isinstance(right, float):
        return math.isclose(left, right, rel_tol=tolerance, abs_tol=tolerance) or (
            math.isnan(left) and math.isnan(right)
        )
    if isinstance(left, (list, tuple)) and isinstance(right, (list, tuple)):
        return len(left) == len(right) and all(
            _values_equal(*pair, tolerance) for pair in zip(left, right)
        )
    return left == right
