import math
import re
import struct
from collections import Counter

import numpy as np
import pytest

from mapsheaf.kernels.projections import to_wgs84
from mapsheaf.operators.tiling import ATTRIBUTES_TYPE, assemble_tiles, clip_to_tiles
from mapsheaf.plans import webmaps
from mapsheaf.sources.prj import WGS_84, coordinate_system
from mapsheaf.sources.tables import StoredTable
from tests.support import files, plane
from tests.support.compare import LINES_TYPE, POINT, POLYGONS_TYPE, check, rows
from tests.support.dataset import GEOMETRY_COLUMN
from tests.support.memory import track_batch_sizes

LABELS_SCHEMA = f"layer string, id bigint, attributes {ATTRIBUTES_TYPE}"
CONIC_PARAMETERS = {
    "Central_Meridian": -96,
    "Latitude_Of_Origin": 23,
    "Standard_Parallel_1": 29.5,
    "Standard_Parallel_2": 45.5,
}
CLARKE_1866 = WGS_84.replace("6378137.0,298.257223563", "6378206.4,294.9786982")


def make_projected_crs(base_crs, method, **parameters):
    parameters_wkt = "".join(
        f'PARAMETER["{name}",{value}],' for name, value in parameters.items()
    )
    return f'PROJCS["test",{base_crs},PROJECTION["{method}"],{parameters_wkt}UNIT["Meter",1.0]]'


def decode_varints(data):
    value = shift = 0
    for byte in data:
        value = value | (byte & 127) << shift
        shift = shift + 7
        if byte < 128:
            yield value
            value = shift = 0


def message(data):
    """Decode a protobuf message into lists of values keyed by field number."""
    fields, stream = {}, iter(data)
    for tag in (varints := decode_varints(stream)):
        value = 8 if tag & 7 == 1 else next(varints)
        fields.setdefault(tag >> 3, []).append(
            bytes(next(stream) for _ in range(value)) if tag & 7 else value
        )
    return fields


def attribute(data):
    ((field_number, (value,)),) = message(data).items()
    return (
        value.decode()
        if field_number == 1
        else (
            struct.unpack("<d", value)[0]
            if field_number == 3
            else (value >> 1) ^ -(value & 1)
        )
    )


def decoded(tile):
    """Yield (layer, id, attributes, geometry type, paths) for each feature in a vector tile."""
    for layer in map(message, message(tile)[3]):
        assert (layer[15], layer[5]) == ([2], [4096])
        values = list(map(attribute, layer.get(4, ())))
        for feature in map(message, layer[2]):
            tags = list(decode_varints(feature[2][0]))
            attributes = {
                layer[3][key_index].decode(): values[value_index]
                for key_index, value_index in zip(tags[::2], tags[1::2])
            }
            paths, cursor = [], (0, 0)
            for command in (varints := decode_varints(feature[4][0])):
                paths += [[]] * (command & 7 == 1)
                for _ in range(command >> 3):
                    if command & 7 != 7:
                        cursor = tuple(
                            coord + ((delta >> 1) ^ -(delta & 1))
                            for coord, delta in zip(cursor, varints)
                        )
                    paths[-1].append(paths[-1][0] if command & 7 == 7 else cursor)
            yield layer[1][0].decode(), feature[1][0], attributes, feature[3][0], paths


def tile_to_degrees(x, y):
    """Convert (x, y) in tile units at zoom level 1 to [longitude, latitude]."""
    return [
        x / 8192 * 360 - 180,
        math.degrees(math.atan(math.sinh(math.pi * (1 - y / 4096)))),
    ]


# The first four cases are worked examples from Snyder's map projections manual.
@pytest.mark.parametrize(
    ("prj", "point", "expected"),
    [
        (
            make_projected_crs(
                CLARKE_1866,
                "Transverse_Mercator",
                Central_Meridian=-75,
                Scale_Factor=0.9996,
            ),
            127106.5 + 4484124.4j,
            -73.5 + 40.5j,
        ),
        (
            make_projected_crs(CLARKE_1866, "Mercator", Central_Meridian=-180),
            11688673.7 + 4139145.6j,
            -75 + 35j,
        ),
        (
            make_projected_crs(
                CLARKE_1866,
                "Lambert_Conformal_Conic",
                Central_Meridian=-96,
                Latitude_Of_Origin=23,
                Standard_Parallel_1=33,
                Standard_Parallel_2=45,
            ),
            1894410.9 + 1564649.5j,
            -75 + 35j,
        ),
        (
            make_projected_crs(CLARKE_1866, "Albers", **CONIC_PARAMETERS),
            1885472.7 + 1535925.0j,
            -75 + 35j,
        ),
        (
            make_projected_crs(
                CLARKE_1866,
                "Albers",
                **{name: -value for name, value in CONIC_PARAMETERS.items()},
            ),
            -1885472.7 - 1535925.0j,
            75 - 35j,
        ),
        # Datum shifts: a 36 arc-second rotation about the Z axis, and a 0.01 degree translation north at the equator.
        (
            WGS_84.replace("563]]", "563],TOWGS84[0,0,0,0,0,36,0]]"),
            20 + 50j,
            20.01 + 50j,
        ),
        (
            WGS_84.replace("563]]", "563],TOWGS84[0,0,1105.743]]").replace(
                'h",0.0', 'h",2.5'
            ),
            179 + 0j,
            -178.5 + 0.01j,
        ),
        (
            make_projected_crs(WGS_84, "Mercator_Auxiliary_Sphere"),
            10018754.17 + 20037508.34j,
            90 + 85.0511288j,
        ),
        (
            make_projected_crs(
                WGS_84,
                "Transverse_Mercator",
                Latitude_Of_Origin=-36,
                False_Easting=5,
                False_Northing=7,
            ),
            5 + 7j,
            -36j,
        ),
        (
            make_projected_crs(
                WGS_84,
                "Lambert_Conformal_Conic_1SP",
                Latitude_Of_Origin=-30,
                Central_Meridian=20,
            ),
            0j,
            20 - 30j,
        ),
        (WGS_84, 12.5 - 3j, 12.5 - 3j),
    ],
)
def test_to_wgs84_matches_reference_coordinates(prj, point, expected):
    assert to_wgs84(np.array([point]), coordinate_system(prj))[0] == pytest.approx(
        expected, abs=2e-6
    )


@pytest.mark.parametrize(
    "prj",
    [
        'LOCAL_CS["Site",UNIT["Meter",1.0]]',
        make_projected_crs(WGS_84, "Robinson"),
        WGS_84[:-1],
    ],
)
def test_rejects_unsupported_or_malformed_crs(prj):
    with pytest.raises(ValueError, match="isn't"):
        coordinate_system(prj)


def expected_vertex_rows(feature, source_crs):
    """Yield the expected vertex rows for a feature, excluding the provenance columns."""
    geometry = files.geometry(feature.set.family, feature.paths, 3)
    if geometry is None:
        yield 0, 0, 0, feature["NAME"], None, None, None
        return
    parts = [[path] for path in feature.paths]
    if feature.set.family == "polygon":
        parts = [
            [p["shell"][:: -1 if plane.signed_area(p["shell"]) > 0 else 1], *p["holes"]]
            for p in geometry
        ]
    for piece_no, rings in enumerate(parts, 1):
        for ring_no, ring in enumerate(rings):
            positions = to_wgs84(
                np.array([complex(*vertex[:2]) for vertex in ring]), source_crs
            ).tolist()
            for vertex_no, (position, vertex) in enumerate(zip(positions, ring), 1):
                yield piece_no, ring_no, vertex_no, feature[
                    "NAME"
                ], position.real, position.imag, [*vertex, None][2]


def test_layer_reproject(spark, data, tmp_path):
    shapefiles = [
        ("partner_files", shapefile) for shapefile in data.sets_in("partner_files")
    ]
    shapefiles += [
        ("archive_files", shapefile)
        for shapefile in data.layer_sets("P_AREA_ADMINISTRATION")
    ]
    result = webmaps.layer_reproject(spark, data.folder, tmp_path)
    expected = []
    quarantined_paths = []
    for table, shapefile in shapefiles:
        wkt = shapefile.parts.get("prj", b"").decode()
        wkt_without_strings = re.sub('"[^"]*"', "", wkt)
        has_balanced_brackets = (
            0 < wkt_without_strings.count("[") == wkt_without_strings.count("]")
        )
        if not has_balanced_brackets or re.search(
            r'PROJECTION\["(?!Transv|Lambert|Albers|Merc)', wkt
        ):
            quarantined_paths.append((f"{table}/{shapefile.path}",))
            continue
        source_crs = coordinate_system(wkt, webmaps.LOCAL_GRID)
        expected += [
            (table, *feature.origin, *row)
            for feature in shapefile.features
            for row in expected_vertex_rows(feature, source_crs)
        ]
        output_path = tmp_path / "sets" / table / shapefile.path
        assert (
            output_path.read_bytes(),
            output_path.with_suffix(".prj").read_text(),
        ) == (shapefile.parts["dbf"], WGS_84)
        if any(paths for *_, paths in shapefile.shapes):
            _, bbox, shapes = files.parse_shp(
                output_path.with_suffix(".shp").read_bytes()
            )
            assert bbox == plane.box(
                [
                    vertex[:2]
                    for *_, paths in shapes
                    for path in paths or ()
                    for vertex in path
                ]
            )
    schema = "source_table string, file_path string, rec bigint, piece_no int, ring_no int, vertex_no int"
    check(
        result,
        f"{schema}, NAME string, lon double, lat double, z double",
        expected,
        1e-12,
    )
    check(
        StoredTable(spark, tmp_path / "quarantine").read().select("file_path"),
        None,
        quarantined_paths,
    )


def test_reprojects_each_shapefile_from_its_own_crs_or_the_fallback(spark, tmp_path):
    mercator = make_projected_crs(CLARKE_1866, "Mercator", Central_Meridian=-180)
    albers = make_projected_crs(CLARKE_1866, "Albers", **CONIC_PARAMETERS)
    points = {
        "A": [11688673.7, 4139145.6],
        "B": [1885472.7, 1535925.0],
        "C": [5.0, 6.0],
    }
    shapefiles = [
        files.make_set(f"{name}_MARKER", [("NAME", "C", 1)], [(name,)], 1, [[[point]]])
        for name, point in points.items()
    ]
    files.save(
        tmp_path / "partner_files",
        *shapefiles,
        {"A_MARKER.prj": mercator.encode(), "B_MARKER.prj": albers.encode()},
    )
    (tmp_path / "archive_files").mkdir()
    rows_with_crs = [("A", -75.0, 35.0), ("B", -75.0, 35.0)]
    for fallback, expected in (
        (WGS_84, [*rows_with_crs, ("C", 5.0, 6.0)]),
        (None, rows_with_crs),
    ):
        result = webmaps.layer_reproject(
            spark, str(tmp_path), tmp_path / "out", fallback=fallback
        )
        check(result.select("NAME", "lon", "lat"), None, expected, 1e-7)
    quarantine = StoredTable(spark, tmp_path / "out/quarantine")
    assert rows(quarantine.read()) == [
        ("partner_files/C_MARKER.dbf", "there is no .prj")
    ]


def test_clips_features_to_buffered_tile_bounds(spark):
    shell, hole = (
        [tile_to_degrees(*vertex) for vertex in ring]
        for ring in (plane.square(3000, 1000, 2000), plane.square(3100, 1100, 10))
    )
    line = [
        tile_to_degrees(*vertex)
        for vertex in ((4000, 10), (5000, 10), (5000, 20), (4000, 20))
    ]
    attributes = [
        ("NAME", None, None, "Café"),
        ("POP", -300, None, None),
        ("SCORE", None, 0.0, None),
    ]
    features_df = spark.createDataFrame(
        [
            ("areas", 7, attributes, [plane.polygon(shell, hole)], None),
            ("ways", 2**52, [], None, {"lines": [line]}),
            (
                "ways",
                2**52 + 1,
                [],
                None,
                {"lines": [[tile_to_degrees(50, 60), tile_to_degrees(50.1, 60)]]},
            ),
        ],
        f"{LABELS_SCHEMA}, __polygon__ {POLYGONS_TYPE}, __polyline__ {LINES_TYPE}",
    )
    tiles = {
        row[:3]: list(decoded(row[-1]))
        for row in rows(assemble_tiles(clip_to_tiles(features_df, [0, 1])))
    }
    assert sorted(tiles) == [(0, 0, 0), (1, 0, 0), (1, 1, 0)]
    area, way, collapsed_way = tiles[1, 0, 0]
    assert area[:4] == ("areas", 7, {"NAME": "Café", "POP": -300, "SCORE": 0.0}, 3)
    assert list(map(plane.signed_area, area[4])) == [1160 * 2000, -100]
    assert way == (
        "ways",
        2**52,
        {},
        2,
        [[(4000, 10), (4160, 10)], [(4160, 20), (4000, 20)]],
    )
    assert collapsed_way[3:] == (1, [[(50, 60)]])
    assert [plane.box(ring) for ring in tiles[1, 1, 0][0][4]] == [
        (-64, 1000, 904, 3000)
    ]


def test_large_tile_is_not_split_or_truncated(spark):
    points = [
        (
            "places",
            n,
            [("NAME", None, None, f"{n:5000}")],
            {"point": tile_to_degrees(3 * n, 100)},
        )
        for n in range(900)
    ]
    clipped_df = clip_to_tiles(
        spark.createDataFrame(points, f"{LABELS_SCHEMA}, {GEOMETRY_COLUMN} {POINT}"),
        [1],
    )
    ((tile,),) = rows(assemble_tiles(clipped_df).select("tile"))
    assert len(tile) > 4 << 20
    assert {feature_id: paths for _, feature_id, _, _, paths in decoded(tile)} == {
        n: [[(3 * n, 100)]] for n in range(900)
    }


def test_vector_tile_export(spark, data, tmp_path):
    max_zoom_features, point_ids = {}, set()
    for zoom, x, y, layers, n_features, n_bytes in rows(
        webmaps.vector_tile_export(spark, data.folder, tmp_path)
    ):
        tile = (tmp_path / f"tiles/{zoom}/{x}/{y}.mvt").read_bytes()
        features = list(decoded(tile))
        assert (
            sorted({feature[0] for feature in features}),
            len(features),
            len(tile),
        ) == (layers, n_features, n_bytes)
        max_zoom_features |= {
            feature_id: (layer, *sorted(attributes.items()))
            for layer, feature_id, attributes, *_ in features
            if zoom == 12
        }
        point_ids |= {
            (zoom, feature_id) for layer, feature_id, *_ in features if layer == "POI"
        }

    def expected_attributes(feature):
        decoded_name = (
            {"NAME": feature.stored["NAME"].decode(feature.set.charset, "replace")}
            if "NAME" in feature.stored
            else {}
        )
        return sorted(
            (key, value)
            for key, value in (feature.values | decoded_name).items()
            if value not in (None, "")
        )

    assert Counter(max_zoom_features.values()) == Counter(
        (feature.set.own_layer, *expected_attributes(feature))
        for feature in data.features()
        if feature[GEOMETRY_COLUMN]
    )
    assert len(point_ids) == 5 * sum(
        layer == "POI" for layer, *_ in max_zoom_features.values()
    )


def test_tile_clipping_and_assembly_use_bounded_batches(spark, tmp_path, monkeypatch):
    batch_sizes = track_batch_sizes(spark, monkeypatch, tmp_path / "batches")
    names = [(f"{n:0250}",) for n in range(12_000)]
    shapefile = files.make_set(
        "Z1_POI", [("NAME", "C", 250)], names, 1, [[[[1.0, 2.0]]]] * len(names)
    )
    files.save(tmp_path / "archive_files", shapefile)
    tile_index_df = webmaps.vector_tile_export(spark, str(tmp_path), tmp_path / "out")
    assert {(tile.zoom, tile.n_features) for tile in tile_index_df.collect()} == {
        (zoom, 12_000) for zoom in webmaps.ZOOMS
    }
    assert max(batch_sizes(without="content")) < 2 << 20
