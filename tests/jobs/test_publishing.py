import math
from collections import Counter
from fractions import Fraction
from itertools import pairwise

from mapsheaf.operators.conversion import get_layer_table
from mapsheaf.plans import conversion, publishing
from tests.support import files, plane
from tests.support.compare import (
    LINES_TYPE,
    MULTIPOINT,
    POINT,
    POLYGONS_TYPE,
    check,
    group_by,
    known,
)
from tests.support.dataset import GEOMETRY_COLUMN


def written(shape, family, dimensions=2):
    return (
        files.geometry(family, plane.paths(shape), dimensions)
        if plane.usable(shape)
        else None
    )


def check_headers(folder, shape_code):
    """Assert that every shapefile is well formed, with the correct shape type, bounding box and .shx index."""
    paths = list(folder.rglob("*.shp"))
    assert paths
    for path in paths:
        actual_code, bbox, records = files.parse_shp(path.read_bytes())
        shapes = [record[2] for record in records]
        assert actual_code == shape_code
        assert bbox == (
            plane.box(
                [vertex for shape in known(shapes) for part in shape for vertex in part]
            )
            or (0, 0, 0, 0)
        )
        assert len(files.parse_dbf(path.with_suffix(".dbf").read_bytes())[1]) == len(
            records
        )
        assert [
            path.read_bytes(),
            path.with_suffix(".shx").read_bytes(),
        ] == files.make_shp(shape_code, shapes)


def test_dbf_table_write(spark, data, tmp_path):
    def to_dbf_text(value):
        return (
            (value or "")
            .encode("latin-1", "replace")[:254]
            .decode("latin-1")
            .strip(" \0")
        )

    expected = [
        (
            row["place_id"],
            to_dbf_text(row["place_name"]),
            to_dbf_text(row["category"]),
            row["rating"] if math.isfinite(row["rating"] or 0) else None,
            {True: "true", False: "false"}.get(row["is_open"]),
            row["opened_on"] and row["opened_on"].isoformat(),
        )
        for row in data.table("places")
    ]
    schema = "PLACE_ID bigint, NAME string, CATEGORY string, RATING double, IS_OPEN string, OPENED string"
    check(publishing.dbf_table_write(spark, data.folder, tmp_path), schema, expected)
    assert {path.suffix for path in tmp_path.iterdir()} == {".dbf"}


def test_line_layer_write(spark, data, tmp_path):
    expected = [
        (
            street_id,
            row["sheet_id"],
            (row["street_name"] or "")
            .encode()[:80]
            .decode(errors="ignore")
            .strip(" \0"),
            row["lanes"],
            {True: "true", False: "false"}.get(row["one_way"]),
            written(row[GEOMETRY_COLUMN], "polyline"),
        )
        for street_id, row in data.once("streets").items()
    ]
    schema = f"STREET_ID bigint, sheet_id bigint, NAME string, LANES bigint, ONEWAY string, {GEOMETRY_COLUMN} {LINES_TYPE}"
    check(publishing.line_layer_write(spark, data.folder, tmp_path), schema, expected)
    check_headers(tmp_path, 3)
    assert all(
        path.with_suffix(".cpg").read_text() == "UTF-8"
        for path in tmp_path.glob("*.dbf")
    )


def test_polygon_layer_write(spark, data, tmp_path):
    def orient_rings(shape):
        for polygon in shape:
            for ring_no, ring in enumerate(plane.paths([polygon])):
                yield (
                    ring[::-1]
                    if plane.signed_area(ring) * (-1 if ring_no else 1) > 0
                    else ring
                )

    expected = [
        (
            district_id,
            row["parent_id"],
            row["tier"],
            (
                files.geometry("polygon", orient_rings(row[GEOMETRY_COLUMN]))
                if plane.usable(row[GEOMETRY_COLUMN])
                else None
            ),
        )
        for district_id, row in data.once("districts").items()
    ]
    schema = f"DIST_ID bigint, PARENT_ID bigint, TIER bigint, {GEOMETRY_COLUMN} {POLYGONS_TYPE}"
    check(
        publishing.polygon_layer_write(spark, data.folder, tmp_path), schema, expected
    )
    check_headers(tmp_path, 5)


def test_point_z_layer_write(spark, data):
    expected = [
        (
            place_id,
            row["sheet_id"],
            "PLACES3D" if shape and len(shape["point"]) == 3 else "PLACES2D",
            shape,
        )
        for place_id, row in data.once("places").items()
        for shape in [written(row[GEOMETRY_COLUMN], "point", 3)]
    ]
    schema = f"PLACE_ID bigint, SHEET_ID bigint, layer_name string, {GEOMETRY_COLUMN} {POINT}"
    check(publishing.point_z_layer_write(spark, data.folder), schema, expected)


def test_multipoint_layer_append_is_idempotent(spark, data, tmp_path):
    expected = [
        (
            group_id,
            row["sheet_id"],
            1 if row["transport"] == "bus" else 2,
            written(row[GEOMETRY_COLUMN], "multipoint"),
        )
        for group_id, row in data.once("stop_groups").items()
    ]
    schema = f"GROUP_ID bigint, SHEET_ID bigint, LOAD_NO bigint, {GEOMETRY_COLUMN} {MULTIPOINT}"
    for _ in range(2):
        check(
            publishing.multipoint_layer_append(spark, data.folder, tmp_path),
            schema,
            expected,
        )
    check_headers(tmp_path, 8)


def test_line_layer_retile(spark, data, tmp_path):
    lengths = Counter()
    for street_id, row in data.usable("streets").items():
        for start, end in plane.edges(row[GEOMETRY_COLUMN]["lines"]):
            axis_ranges = [
                (Fraction(first), Fraction(last)) for first, last in zip(start, end)
            ]
            split_fractions = {Fraction(0), Fraction(1)}
            for first, last in axis_ranges:
                grid_lines = range(
                    math.floor(min(first, last) / 5) + 1,
                    math.ceil(max(first, last) / 5),
                )
                split_fractions |= {
                    (5 * grid_line - first) / (last - first) for grid_line in grid_lines
                }
            for low, high in pairwise(sorted(split_fractions)):
                tile = [
                    math.floor((first + (last - first) * (low + high) / 2) / 5)
                    for first, last in axis_ranges
                ]
                lengths[street_id, *tile] += math.dist(start, end) * (high - low)
    expected = [(*key, length) for key, length in lengths.items() if length > 1e-6]
    schema = "street_id bigint, grid_x bigint, grid_y bigint, length_km double"
    check(
        publishing.line_layer_retile(spark, data.folder, tmp_path),
        schema,
        expected,
        1e-9,
    )
    assert len(list(tmp_path.glob("*.dbf"))) == len({row[1:3] for row in expected})


def test_layer_compaction(spark, data, tmp_path):
    roads = data.features("ROAD_GENERAL1")
    name_width = max(
        field.width
        for shapefile in data.layer_sets("ROAD_GENERAL1")
        for field in shapefile.fields
        if field.name == "NAME"
    )
    expected = [
        (
            road.set.region,
            road["LINK_ID"],
            road["NAME"] or "",
            *road.pick(f"CLASS LANES WIDTH SPEED ONEWAY SURVEYED {GEOMETRY_COLUMN}"),
            name_width,
        )
        for road in roads
    ]
    schema = f"""region int, LINK_ID bigint, NAME string, CLASS bigint, LANES bigint, WIDTH double, SPEED double,
        ONEWAY string, SURVEYED string, {GEOMETRY_COLUMN} {LINES_TYPE}, name_width int"""
    check(conversion.layer_compaction(spark, data.folder, tmp_path), schema, expected)
    dbf_paths = list(tmp_path.rglob("*.dbf"))
    assert len(dbf_paths) == len({road.set.region for road in roads})
    preserved_fields = {
        ("WIDTH", "N", 6, 2),
        ("SPEED", "F", 8, 0),
        ("ONEWAY", "L", 1, 0),
        ("SURVEYED", "D", 8, 0),
    }
    assert preserved_fields <= set(files.parse_dbf(dbf_paths[0].read_bytes())[0])


def test_layer_transcode(spark, data, tmp_path):
    expected = [
        (
            feature.set.region,
            feature.set.path.split("edition=")[1].split("/")[0],
            feature["POI_ID"],
            name,
            *feature.pick(f"CATEGORY RATING {GEOMETRY_COLUMN}"),
        )
        for feature in data.features("POI")
        for name in [feature.stored["NAME"].decode(feature.set.charset, "replace")]
    ]
    schema = f"region int, edition string, POI_ID bigint, NAME string, CATEGORY bigint, RATING double, {GEOMETRY_COLUMN} {POINT}"
    check(conversion.layer_transcode(spark, data.folder, tmp_path), schema, expected)
    assert {
        dbf_path.with_suffix(".cpg").read_text() for dbf_path in tmp_path.rglob("*.dbf")
    } == {"UTF-8"}


def test_geojson_export(spark, data):
    def to_geojson_coordinates(polygon):
        rings = enumerate(plane.paths([polygon]))
        return [
            ring[::-1] if plane.signed_area(ring) * (-1 if ring_no else 1) < 0 else ring
            for ring_no, ring in rings
        ]

    expected = [
        (
            *feature.origin,
            *feature.pick("AREA_ID NAME POP"),
            feature[GEOMETRY_COLUMN] and "MultiPolygon",
            feature[GEOMETRY_COLUMN]
            and list(map(to_geojson_coordinates, feature[GEOMETRY_COLUMN])),
        )
        for feature in data.features("P_AREA_ADMINISTRATION")
    ]
    schema = """file_path string, rec bigint, AREA_ID bigint, NAME string, POP bigint, geometry_type string,
        coordinates array<array<array<array<double>>>>"""
    check(conversion.geojson_export(spark, data.folder), schema, expected)


def test_archive_to_tables_is_idempotent(spark, data, tmp_path):
    expected = [
        (
            *key,
            len({feature.set.path for feature in group}),
            len(group),
            len(known(feature[GEOMETRY_COLUMN] for feature in group)),
            sum(len(plane.vertices(feature[GEOMETRY_COLUMN])) for feature in group),
            sum(len(known(feature.values.values())) for feature in group),
        )
        for key, group in group_by(
            data.features(), lambda feature: (feature.set.own_layer, feature.set.region)
        ).items()
    ]
    schema = """own_layer string, region int, n_sets bigint, n_features bigint, n_geometries bigint,
        n_vertices bigint, n_values bigint"""
    for _ in range(2):
        check(
            conversion.archive_to_tables(spark, data.folder, tmp_path), schema, expected
        )


def test_feature_quarantine(spark, data, tmp_path):
    specs_by_layer, expected = (
        group_by(data.table("layer_specs"), lambda spec: spec["layer_name"]),
        [],
    )
    for feature in data.features():
        for spec in specs_by_layer[feature.set.own_layer]:
            value = feature[spec["field_name"]]
            field_key = (*feature.origin, spec["field_name"], feature.set.own_layer)
            if value in (None, ""):
                expected += [(*field_key, "missing", None)] * spec["is_required"]
            elif not isinstance(value, str):
                expected += [(*field_key, "too_low", float(value))] * (
                    spec["min_value"] is not None and value < spec["min_value"]
                )
                expected += [(*field_key, "too_high", float(value))] * (
                    spec["max_value"] is not None and value > spec["max_value"]
                )
    schema = "file_path string, rec bigint, field_name string, own_layer string, reason string, found_value double"
    check(conversion.feature_quarantine(spark, data.folder, tmp_path), schema, expected)

    quarantined_keys = {row[:2] for row in expected}
    road_keys = [
        feature.origin
        for feature in data.features()
        if feature.set.own_layer == "ROAD_GENERAL1"
    ]
    outcomes_df = (
        get_layer_table(spark, tmp_path, "ROAD_GENERAL1", "outcome")
        .read()
        .select("file_path", "rec", "outcome")
    )
    check(
        outcomes_df,
        None,
        [
            (*key, "quarantine" if key in quarantined_keys else "clean")
            for key in road_keys
        ],
    )
