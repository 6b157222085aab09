import datetime
import math
from collections import Counter
from itertools import combinations

import numpy as np

from mapsheaf.plans import places, streams
from mapsheaf.sources.tables import StoredTable
from tests.support import graphs, plane
from tests.support.compare import (
    POINT,
    check,
    group_by,
    known,
    mean,
    rows,
    assert_rows_equal,
)
from tests.support.dataset import GEOMETRY_COLUMN


def test_place_density_pyramid(spark, data):
    expected = []
    for zoom_level in range(8):
        cell_size = 32 / 2**zoom_level
        places_by_cell = group_by(
            data.usable("places").values(),
            lambda row: tuple(
                math.floor(coord / cell_size)
                for coord in row[GEOMETRY_COLUMN]["point"][:2]
            ),
        )
        for cell, group in places_by_cell.items():
            counts = Counter(known(row["category"] for row in group))
            top_category = min(
                counts, key=lambda category: (-counts[category], category), default=None
            )
            expected.append(
                (
                    zoom_level,
                    *cell,
                    len(group),
                    mean(known(row["rating"] for row in group)),
                    top_category,
                )
            )
    schema = "zoom_level int, grid_x bigint, grid_y bigint, n_places bigint, mean_rating double, top_category string"
    check(places.place_density_pyramid(spark, data.folder), schema, expected, 1e-9)


def test_places_in_districts(spark, data):
    place_ids, positions, expected = (
        list(data.positions),
        np.array(list(data.positions.values())),
        [],
    )
    for district_id, row in data.usable("districts").items():
        rings = plane.paths(row[GEOMETRY_COLUMN])
        bbox = plane.box(plane.vertices(row[GEOMETRY_COLUMN]))
        for index in np.flatnonzero(
            ((positions >= bbox[:2]) & (positions <= bbox[2:])).all(axis=1)
        ):
            if plane.point_in_rings(point := data.positions[place_ids[index]], rings):
                expected.append(
                    (
                        place_ids[index],
                        district_id,
                        row["tier"],
                        plane.point_on_rings(point, rings),
                    )
                )
    expected += [
        (place_id, None, None, None)
        for place_id in set(place_ids) - {row[0] for row in expected}
    ]
    check(
        places.places_in_districts(spark, data.folder),
        "place_id bigint, district_id bigint, tier int, on_border boolean",
        expected,
    )


def test_nearest_street(spark, data):
    expected = graphs.nearest(
        data.positions,
        {
            street_id: row[GEOMETRY_COLUMN]
            for street_id, row in data.usable("streets").items()
        },
        1.0,
        1e-9,
    )
    check(
        places.nearest_street(spark, data.folder),
        "place_id bigint, street_id bigint, distance_km double",
        expected,
        1e-9,
    )


def test_place_clusters(spark, data):
    schema = "place_id bigint, n_neighbours bigint, is_core boolean, cluster_id bigint"
    check(
        places.place_clusters(spark, data.folder),
        schema,
        graphs.clusters(data.positions, 0.1, 5),
    )


def test_place_service_centres(spark, data):
    schema = "place_id bigint, x double, y double, centre_no int, centre_x double, centre_y double"
    actual = rows(places.place_service_centres(spark, data.folder), schema)
    assert_rows_equal(
        [row[:3] for row in actual],
        [(place_id, *point) for place_id, point in data.positions.items()],
    )
    centres = sorted({row[3:] for row in actual})
    assert [centre[0] for centre in centres] == list(range(12))
    assert len({centre[1:] for centre in centres}) == 12

    points = np.array([row[1:3] for row in actual])
    assignments = np.array([row[3] for row in actual])
    squared_distances = ((points[:, None] - np.array(centres)[:, 1:]) ** 2).sum(axis=2)
    assert np.array_equal(
        squared_distances[np.arange(len(actual)), assignments],
        squared_distances.min(axis=1),
    )
    cost = squared_distances.min(axis=1).sum()
    cost_at_centroids = sum(
        points[assignments == n].var(axis=0).sum() * (assignments == n).sum()
        for n in range(12)
    )
    assert cost_at_centroids >= 0.99 * cost
    assert cost <= points.var(axis=0).sum() * len(points) / 4


def test_balanced_spatial_layout(spark, data, tmp_path):
    actual = rows(
        places.balanced_spatial_layout(spark, data.folder, tmp_path),
        "place_id bigint, x double, y double, block_no int",
    )
    assert_rows_equal(
        [row[:3] for row in actual],
        [(place_id, *point) for place_id, point in data.positions.items()],
    )
    assert len({row[1:] for row in actual}) == len({row[1:3] for row in actual})
    points_by_block = {
        block_no: [row[1:3] for row in group]
        for block_no, group in group_by(actual, lambda row: row[3]).items()
    }
    assert set(points_by_block) <= set(range(64))
    max_coord_ties = max(
        count
        for axis in (1, 2)
        for count in Counter(row[axis] for row in actual).values()
    )
    assert (
        max(map(len, points_by_block.values()))
        <= 1.25 * len(actual) / 64 + 2 * max_coord_ties
    )
    for bbox_a, bbox_b in combinations(map(plane.box, points_by_block.values()), 2):
        assert min(bbox_a[2], bbox_b[2]) <= max(bbox_a[0], bbox_b[0]) or min(
            bbox_a[3], bbox_b[3]
        ) <= max(bbox_a[1], bbox_b[1])
    expected_index = [
        (block_no, len(points), *plane.box(points))
        for block_no, points in points_by_block.items()
    ]
    check(StoredTable(spark, tmp_path / "index").read(), None, expected_index)


def test_stream_survey_counts(spark, data):
    surveyed_places = [
        row for row in data.once("places").values() if row["surveyed_at"]
    ]
    expected = []
    for key, group in group_by(
        surveyed_places, lambda row: (row["sheet_id"], row["surveyed_at"].date())
    ).items():
        n_late = sum(
            row["received_at"] - row["surveyed_at"] > datetime.timedelta(days=1)
            for row in group
        )
        bbox = plane.box(
            [
                row[GEOMETRY_COLUMN]["point"]
                for row in group
                if plane.usable(row[GEOMETRY_COLUMN])
            ]
        )
        expected.append((*key, len(group), n_late, *(bbox or [None] * 4)))
    schema = """sheet_id bigint, survey_day date, n_places bigint, n_late bigint, x_min double,
        y_min double, x_max double, y_max double"""
    check(streams.stream_survey_counts(spark, data.folder), schema, expected)


def test_stream_layer_write(spark, data):
    expected = [
        (
            f"{row['received_at']:%Y-%m}",
            row["place_id"],
            row["sheet_id"],
            (
                {"point": row[GEOMETRY_COLUMN]["point"][:2]}
                if plane.usable(row[GEOMETRY_COLUMN])
                else None
            ),
        )
        for row in data.table("places")
    ]
    check(
        streams.stream_layer_write(spark, data.folder),
        f"received_month string, PLACE_ID bigint, SHEET_ID bigint, {GEOMETRY_COLUMN} {POINT}",
        expected,
    )
