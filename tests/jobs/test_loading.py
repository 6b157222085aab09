import datetime
import re

import numpy as np
import pytest

from mapsheaf.plans import inspection, loading, selection
from tests.support import files, plane
from tests.support.compare import (
    LINES_TYPE,
    MULTIPOINT,
    POINT,
    POLYGONS_TYPE,
    check,
    text,
)
from tests.support.dataset import GEOMETRY_COLUMN

ORIGIN_SCHEMA = "file_path string, rec bigint"
ADMIN = "P_AREA_ADMINISTRATION"
ROADS = "ROAD_GENERAL1"
AREA_SCHEMA = f"""AREA_ID bigint, NAME string, KIND string, COUNTY bigint, POP bigint, FOUNDED string,
    COASTAL string, {GEOMETRY_COLUMN} {POLYGONS_TYPE}"""
ROAD = """LINK_ID bigint, NAME string, CLASS bigint, LANES bigint, WIDTH double, SPEED double,
    ONEWAY string, SURVEYED string"""
PROPERTIES_SCHEMA = (
    "file_path string, fid string, property_name string, property_value string"
)


def get_column_names(schema):
    return " ".join(column.split()[0] for column in re.split(r",\s+", schema))


def check_features(df, schema, features):
    check(
        df,
        f"{ORIGIN_SCHEMA}, {schema}",
        [
            feature.origin + feature.pick(get_column_names(schema))
            for feature in features
        ],
    )


def identity(feature):
    return feature.set.path, f"{feature.set.stem}.{feature.rec}"


def convert_if_not_null(convert, value):
    return None if value is None else convert(value)


@pytest.mark.parametrize(
    ("job", "layer", "schema"),
    [
        (loading.admin_area_load, ADMIN, AREA_SCHEMA),
        (loading.road_layer_load, ROADS, f"{ROAD}, {GEOMETRY_COLUMN} {LINES_TYPE}"),
        (
            loading.point_layer_load,
            "POI",
            f"POI_ID bigint, NAME string, CATEGORY bigint, RATING double, {GEOMETRY_COLUMN} {POINT}",
        ),
        (
            loading.multipoint_layer_load,
            "ENTRANCE",
            f"SITE_ID bigint, NAME string, {GEOMETRY_COLUMN} {MULTIPOINT}",
        ),
        (
            loading.attribute_table_read,
            "ROAD_RULES",
            "LINK_ID bigint, RULE string, AMOUNT double, SINCE string, MEMO string",
        ),
    ],
    ids=["polygons", "lines", "points", "multipoints", "no geometry"],
)
def test_layer_loads(spark, data, job, layer, schema):
    df = job(spark, data.folder)
    check_features(df, schema, data.features(layer))
    assert df.schema[2].metadata["fieldType"] == ord("N")


def test_drifted_layer_merge(spark, data):
    schema = f"""{ORIGIN_SCHEMA}, PARCEL_ID bigint, COVER string, SCORE double, ZONING string,
        HOLDER string, REMARK string, {GEOMETRY_COLUMN} {POLYGONS_TYPE}"""
    expected = [
        (
            *feature.origin,
            *feature.pick("PARCEL_ID COVER"),
            convert_if_not_null(float, feature["SCORE"]),
            text(feature["ZONING"]),
            *feature.pick(f"HOLDER REMARK {GEOMETRY_COLUMN}"),
        )
        for feature in data.features("LANDUSE")
    ]
    check(loading.drifted_layer_merge(spark, data.folder), schema, expected)


def test_all_layers_read(spark, data):
    fields = (
        "NAME string, AREA_ID bigint, LINK_ID bigint, POI_ID bigint, SITE_ID bigint"
    )
    expected = [
        (
            *feature.origin,
            *feature.pick(get_column_names(fields)),
            sum(value is not None for value in feature.values.values()),
        )
        for feature in data.features()
    ]
    check(
        loading.all_layers_read(spark, data.folder),
        f"{ORIGIN_SCHEMA}, {fields}, n_filled int",
        expected,
    )


def test_column_projection(spark, data):
    schema = "SURVEYED string, LANES bigint, LINK_ID bigint"
    check(
        loading.column_projection(spark, data.folder),
        schema,
        [feature.pick(get_column_names(schema)) for feature in data.features(ROADS)],
    )


def test_user_schema_read(spark, data):
    schema = f"""{ORIGIN_SCHEMA}, WIDTH float, LINK_ID string, CLASS int, LANES bigint, SPEED string,
        SURVEYED string, TOLL double"""
    expected = []
    for feature in data.features(ROADS):
        width = convert_if_not_null(
            lambda value: float(np.float32(value)), feature["WIDTH"]
        )
        speed = convert_if_not_null(
            lambda digits: digits if "." in digits else f"{digits}.0",
            text(feature["SPEED"]),
        )
        expected.append(
            (
                *feature.origin,
                width,
                text(feature["LINK_ID"]),
                *feature.pick("CLASS LANES"),
                speed,
                feature["SURVEYED"],
                None,
            )
        )
    check(loading.user_schema_read(spark, data.folder), schema, expected)


def test_declared_encoding_read(spark, data):
    expected = []
    for feature in data.features("POI"):
        name = feature.stored["NAME"].decode(feature.set.charset, "replace")
        expected.append(
            (*feature.origin, feature["POI_ID"], feature.set.charset, name, len(name))
        )
    schema = (
        f"{ORIGIN_SCHEMA}, POI_ID bigint, charset_name string, NAME string, n_chars int"
    )
    check(loading.declared_encoding_read(spark, data.folder), schema, expected)


def test_logical_date_typing(spark, data):
    expected = [
        (
            *feature.origin,
            founded,
            convert_if_not_null(datetime.date.fromisoformat, founded),
            coastal,
            convert_if_not_null("true".__eq__, coastal),
        )
        for feature in data.features(ADMIN)
        for founded, coastal in [feature.pick("FOUNDED COASTAL")]
    ]
    schema = f"{ORIGIN_SCHEMA}, FOUNDED string, founded_on date, COASTAL string, is_coastal boolean"
    check(loading.logical_date_typing(spark, data.folder), schema, expected)


def test_zm_layer_vertices(spark, data):
    expected = []
    for feature in (
        feature
        for layer in ("SPOT_HEIGHT", "ENTRANCE", "RAIL_GENERAL1", "LANDUSE")
        for feature in data.features(layer)
    ):
        shape = files.geometry(feature.set.family, feature.paths, 3) or []
        parts = (
            [plane.paths([polygon]) for polygon in shape]
            if isinstance(shape, list)
            else [[path] for path in plane.paths(shape)]
        )
        expected += [
            (
                *feature.origin,
                part_no,
                ring_no,
                vertex_no,
                feature.set.family,
                *[*vertex, None][:3],
            )
            for part_no, rings in enumerate(parts, 1)
            for ring_no, ring in enumerate(rings)
            for vertex_no, vertex in enumerate(ring, 1)
        ]
    schema = f"{ORIGIN_SCHEMA}, piece_no int, ring_no int, vertex_no int, family string, x double, y double, z double"
    check(loading.zm_layer_vertices(spark, data.folder), schema, expected)


def test_simplified_polygons(spark, data):
    def to_bbox_polygon(shape):
        x_min, y_min, x_max, y_max = plane.box(plane.vertices(shape))
        return [
            plane.polygon(
                [
                    [x_min, y_min],
                    [x_min, y_max],
                    [x_max, y_max],
                    [x_max, y_min],
                    [x_min, y_min],
                ]
            )
        ]

    expected = [
        (
            *feature.origin,
            feature["AREA_ID"],
            convert_if_not_null(to_bbox_polygon, feature[GEOMETRY_COLUMN]),
        )
        for feature in data.features(ADMIN)
    ]
    check(
        loading.simplified_polygons(spark, data.folder),
        f"{ORIGIN_SCHEMA}, AREA_ID bigint, {GEOMETRY_COLUMN} {POLYGONS_TYPE}",
        expected,
    )


def test_simplified_lines(spark, data):
    def to_bbox_diagonal(shape):
        bbox = list(plane.box(plane.vertices(shape)))
        return {"lines": [[bbox[:2], bbox[2:]]]}

    expected = [
        (
            *feature.origin,
            feature["NAME"],
            convert_if_not_null(to_bbox_diagonal, feature[GEOMETRY_COLUMN]),
        )
        for feature in data.features("GENERAL1")
    ]
    check(
        loading.simplified_lines(spark, data.folder),
        f"{ORIGIN_SCHEMA}, NAME string, {GEOMETRY_COLUMN} {LINES_TYPE}",
        expected,
    )


def test_layer_suffix_select(spark, data):
    expected = []
    for layer in (
        "ROAD_GENERAL1",
        "GENERAL1",
        "road_general1",
        "POI",
        "ADMINISTRATION",
        "ROAD",
        "LEGEND",
    ):
        paths = [feature.set.path for feature in data.features(layer)]
        error = None if data.layer_sets(layer) else "No dbf file found"
        expected.append(
            (
                layer,
                len(set(paths)),
                len(paths),
                min(paths, default=None),
                max(paths, default=None),
                error,
            )
        )
    schema = """layer_option string, n_sets bigint, n_features bigint, first_path string,
        last_path string, error_text string"""
    check(selection.layer_suffix_select(spark, data.folder), schema, expected)


def test_path_list_read(spark, data):
    expected = [
        (
            *feature.origin,
            feature["LINK_ID"],
            *(
                (len(feature.paths), len(plane.vertices(feature[GEOMETRY_COLUMN])))
                if feature[GEOMETRY_COLUMN]
                else (None, None)
            ),
        )
        for feature in data.features(ROADS)
        if feature.set.region in (1, 2, 3)
    ]
    check(
        selection.path_list_read(spark, data.folder),
        f"{ORIGIN_SCHEMA}, LINK_ID bigint, n_lines int, n_vertices int",
        expected,
    )


def test_partition_folder_read(spark, data):
    expected = [
        (
            *feature.origin,
            *feature.pick(f"LINK_ID NAME {GEOMETRY_COLUMN}"),
            feature.set.region,
            "2023b",
        )
        for feature in data.features(ROADS)
        if feature.set.region <= 4 and "/edition=2023b/" in feature.set.path
    ]
    schema = f"{ORIGIN_SCHEMA}, LINK_ID bigint, NAME string, {GEOMETRY_COLUMN} {LINES_TYPE}, region int, edition string"
    check(selection.partition_folder_read(spark, data.folder), schema, expected)


def test_attribute_filter(spark, data):
    def matches_filter(feature):
        is_main_road = feature["CLASS"] is not None and feature["CLASS"] <= 3
        return (
            is_main_road
            and ((feature["WIDTH"] or 0) >= 7.5 or feature["ONEWAY"] == "true")
            and (feature["SURVEYED"] or "") >= "2020"
        )

    schema = f"LINK_ID bigint, CLASS bigint, WIDTH double, ONEWAY string, SURVEYED string, {GEOMETRY_COLUMN} {LINES_TYPE}"
    check_features(
        selection.attribute_filter(spark, data.folder),
        schema,
        filter(matches_filter, data.features(ROADS)),
    )


def test_bbox_filter(spark, data):
    intersecting = [
        feature
        for feature in data.features(ROADS)
        if feature[GEOMETRY_COLUMN]
        and plane.boxes_intersect(
            plane.box(plane.vertices(feature[GEOMETRY_COLUMN])), (10, 20, 30, 40)
        )
    ]
    check_features(
        selection.bbox_filter(spark, data.folder),
        f"LINK_ID bigint, NAME string, {GEOMETRY_COLUMN} {LINES_TYPE}",
        intersecting,
    )


def test_layer_preview(spark, data):
    expected = [
        (row_no, *feature.origin, *feature.pick(get_column_names(AREA_SCHEMA)))
        for row_no, feature in enumerate(data.features(ADMIN)[:20], 1)
    ]
    check(
        inspection.layer_preview(spark, data.folder),
        f"row_no int, {ORIGIN_SCHEMA}, {AREA_SCHEMA}",
        expected,
    )


def test_road_feature_dump(spark, data):
    expected = [
        (*identity(feature), text(feature[GEOMETRY_COLUMN]))
        for feature in data.features(ROADS)
    ]
    check(
        inspection.road_feature_dump(spark, data.folder),
        "file_path string, fid string, wkt string",
        expected,
    )


def test_feature_properties_long(spark, data):
    names = {
        field.name for shapefile in data.layer_sets("POI") for field in shapefile.fields
    } | {GEOMETRY_COLUMN}
    expected = [
        (*identity(feature), name, text(feature[name]))
        for feature in data.features("POI")
        for name in names
    ]
    check(
        inspection.feature_properties_long(spark, data.folder),
        PROPERTIES_SCHEMA,
        expected,
    )


def test_first_feature_properties(spark, data):
    expected = [
        (*identity(first_feature), name, text(first_feature[name]))
        for shapefile in data.sets
        for first_feature in shapefile.features[:1]
        for name in [
            *first_feature.values,
            *[GEOMETRY_COLUMN] * (shapefile.family != "none"),
        ]
    ]
    check(
        inspection.first_feature_properties(spark, data.folder),
        PROPERTIES_SCHEMA,
        expected,
    )
