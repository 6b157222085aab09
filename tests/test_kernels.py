"""Test the geometry kernels with random rings on a small integer grid, where edges often overlap, touch and cross."""

import numpy as np
import pyarrow as pa
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from mapsheaf.kernels import edges, lines, ragged, rings, shapes
from tests.support import plane
from tests.support.awkward import PATH_TYPE, POLYGONS_TYPE

VERTEX_STRATEGY = st.lists(st.integers(0, 6).map(float), min_size=2, max_size=2)
RING_STRATEGY = st.lists(VERTEX_STRATEGY, min_size=3, max_size=8).map(
    lambda ring: [*ring, ring[0]]
)
MULTIPOLYGONS_STRATEGY = st.lists(
    st.lists(RING_STRATEGY, min_size=1, max_size=3), min_size=1, max_size=3
)
thorough_settings = settings(
    deadline=None, database=None, derandomize=True, max_examples=300
)


def to_flat_shapes(multipolygons):
    return shapes.from_arrow(
        pa.array(
            [
                [plane.polygon(ring) for ring in multipolygon]
                for multipolygon in multipolygons
            ],
            POLYGONS_TYPE,
        ),
        "polygon",
    )


@thorough_settings
@given(MULTIPOLYGONS_STRATEGY, st.sampled_from([1.0, 0.1, 1 / 3]))
def test_repaired_polygons_and_trapezoids_match_even_odd_area(multipolygons, scale):
    multipolygons = [
        [(np.array(ring) * scale).tolist() for ring in multipolygon]
        for multipolygon in multipolygons
    ]
    boundary = edges.even_odd_boundary(to_flat_shapes(multipolygons))
    repaired = shapes.to_arrow(
        edges.polygons(boundary, len(multipolygons)), "polygon"
    ).to_pylist()
    trapezoids = edges.decompose_into_trapezoids(boundary)
    heights = (
        trapezoids["top_left"]
        + trapezoids["top_right"]
        - trapezoids["bottom_left"]
        - trapezoids["bottom_right"]
    )
    areas = np.bincount(
        trapezoids["group"],
        heights * (trapezoids["x_max"] - trapezoids["x_min"]) / 2,
        len(multipolygons),
    )
    for multipolygon, shape, area in zip(multipolygons, repaired, areas):
        expected = pytest.approx(plane.covered_area([multipolygon], all), abs=1e-9)
        assert (area, plane.area(shape or [])) == (expected, expected)
        if scale == 1 and shape:
            assert plane.verdict(shape) == "valid"


@thorough_settings
@given(MULTIPOLYGONS_STRATEGY)
def test_ring_nesting_matches_brute_force_reference(multipolygons):
    assert shapes.to_arrow(
        rings.rings_to_polygons(to_flat_shapes(multipolygons)), "polygon"
    ).to_pylist() == list(map(plane.nested, multipolygons))


@thorough_settings
@given(
    st.lists(st.lists(VERTEX_STRATEGY, min_size=2, max_size=12), min_size=1, max_size=3)
)
def test_simplify_lines_breaks_ties_like_recursive_douglas_peucker(paths):
    polylines = shapes.from_arrow(
        pa.array([{"lines": paths}], pa.struct({"lines": pa.list_(PATH_TYPE)})),
        "polyline",
    )
    assert shapes.to_arrow(
        lines.simplify_lines(polylines, 1.0), "polyline"
    ).to_pylist() == [{"lines": [plane.simplify_line(path, 1) for path in paths]}]


def test_interval_join_yields_bounded_batches(monkeypatch):
    monkeypatch.setattr(ragged, "MATCHES_AT_ONCE", 50)
    groups = np.arange(60) % 2
    values = np.arange(60.0)
    batches = list(ragged.interval_join(groups, values, values + 20, groups, values))
    assert max(len(intervals) for intervals, _ in batches) <= 50 + 11
    actual = sorted(
        pair for intervals, matches in batches for pair in zip(intervals, matches)
    )
    assert actual == [
        (low, value) for low in range(60) for value in range(low, min(low + 21, 60), 2)
    ]


def test_trapezoid_decomposition_is_independent_of_batch_size(monkeypatch):
    monkeypatch.setattr(ragged, "MATCHES_AT_ONCE", 7)
    zigzag_ring = [
        [0, 0],
        *([20 + step if step % 2 else 1, step] for step in range(20)),
        [0, 20],
        [0, 0],
    ]
    trapezoids = edges.decompose_into_trapezoids(
        edges.even_odd_boundary(to_flat_shapes([[zigzag_ring]]))
    )
    heights = (
        trapezoids["top_left"]
        + trapezoids["top_right"]
        - trapezoids["bottom_left"]
        - trapezoids["bottom_right"]
    )
    assert (
        heights * (trapezoids["x_max"] - trapezoids["x_min"])
    ).sum() / 2 == pytest.approx(plane.signed_area(zigzag_ring))
