import math
import random

import pytest
from pyspark.sql.functions import col

from mapsheaf import functions
from tests.support.compare import (
    LINES_TYPE,
    MULTIPOINT,
    POINT,
    POLYGONS_TYPE,
    rows,
    text,
)
from tests.support.plane import polygon, square


def test_plain_number_returns_shortest_round_trip_decimal(spark):
    rng = random.Random(1)
    values = [
        0.0,
        -0.0,
        1e7,
        1e15,
        1e21,
        2e23,
        1e-3,
        9.99e-4,
        5e-324,
        -(2.0**-12),
        12345678.9,
        0.1 + 0.2,
        None,
    ]
    values += [rng.uniform(-1, 1) * 10 ** rng.randint(-20, 14) for _ in range(3000)]
    df = spark.createDataFrame(
        [(value,) for value in [*values, math.nan, -math.inf]], "value double"
    )
    assert [
        row[0] for row in rows(df.select(functions.plain_number(col("value"))))
    ] == [*map(text, values), "NaN", "-Infinity"]


@pytest.mark.parametrize(
    ("family", "data_type", "shape", "wkt"),
    [
        ("point", POINT, {"point": [4.0, 2.5, 9.0]}, "POINT (4 2.5)"),
        (
            "multipoint",
            MULTIPOINT,
            {"points": [[1.0, 2.0], [4.0, 4.0]]},
            "MULTIPOINT ((1 2), (4 4))",
        ),
        (
            "polyline",
            LINES_TYPE,
            {"lines": [[[0.0, 4.0], [4.0, 0.0]]]},
            "MULTILINESTRING ((0 4, 4 0))",
        ),
        (
            "polygon",
            POLYGONS_TYPE,
            [polygon([[0, 0], [0, 4], [4, 4], [0, 0]])],
            "MULTIPOLYGON (((0 0, 0 4, 4 4, 0 0)))",
        ),
    ],
)
def test_geometry_expressions_run_without_python_udfs(
    spark, capsys, family, data_type, shape, wkt
):
    shape_col = col("shape")
    simplified_col = functions.simplified(shape_col, family)
    df = spark.createDataFrame([(shape,), (None,)], f"shape {data_type}").select(
        functions.to_wkt(shape_col, family),
        functions.is_usable(shape_col, family),
        functions.bbox_intersects(shape_col, family, 4, 2.5, 9, 9),
        functions.bbox_intersects(shape_col, family, 4.01, 0, 9, 9),
        functions.envelope(simplified_col, family)
        == functions.envelope(shape_col, family),
        functions.simplified(simplified_col, family) == simplified_col,
    )
    assert rows(df) == [
        (wkt, True, True, False, True, True),
        (None, False, None, None, None, None),
    ]
    df.explain()
    assert "Python" not in capsys.readouterr().out


def test_measurements_are_invariant_to_winding_order_and_translation(spark):
    shape_col = col("shape")
    large_offset = 1e9 + 0.5
    shapes = [
        (
            [
                polygon(
                    square(offset, offset, 4, clockwise),
                    square(offset, offset, 2, clockwise),
                )
            ],
            offset,
        )
        for offset in (0.0, large_offset)
        for clockwise in (True, False)
    ]
    area_centroid = functions.area_and_centroid(shape_col)
    measurements = (
        functions.area(shape_col),
        functions.length(shape_col, "polygon"),
        area_centroid["area"],
        area_centroid["x"] - col("at"),
    )
    actual = rows(
        spark.createDataFrame(shapes, f"shape {POLYGONS_TYPE}, at double").select(
            *measurements
        )
    )
    assert actual == [(12.0, 24.0, 12.0, pytest.approx(7 / 3))] * 4
