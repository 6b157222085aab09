"""Tests for exporting the archive to other tools: GeoParquet, ZIP packages, SQL views and a mirrored table."""

import hashlib
import json
import re
import struct
import zipfile

import pytest
from pyarrow import parquet

import mapsheaf
from mapsheaf.plans import conversion, roads, streams
from tests.support import files, plane
from tests.support.compare import LINES_TYPE, check, group_by, known, rows
from tests.support.dataset import GEOMETRY_COLUMN

ROAD_LAYER = "ROAD_GENERAL1"


def edition(feature):
    match = re.search("edition=([^/]+)/", feature.set.path)
    return match and match[1]


def encode_wkb(family, shape, has_z):
    def add_header(code, body):
        return struct.pack("<BI", 1, code + 1000 * has_z) + body

    def encode_sequence(items):
        return struct.pack("<I", len(items)) + b"".join(items)

    def encode_vertex(coords):
        return struct.pack(f"<{len(coords)}d", *coords)

    def encode_path(vertices):
        return encode_sequence([encode_vertex(coords) for coords in vertices])

    if family == "point":
        return add_header(1, encode_vertex(shape["point"]))
    if family == "multipoint":
        return add_header(
            4,
            encode_sequence(
                [add_header(1, encode_vertex(coords)) for coords in shape["points"]]
            ),
        )
    if family == "polyline":
        return add_header(
            5,
            encode_sequence(
                [add_header(2, encode_path(line)) for line in shape["lines"]]
            ),
        )
    return add_header(
        6,
        encode_sequence(
            [
                add_header(
                    3,
                    encode_sequence(
                        [*map(encode_path, [polygon["shell"], *polygon["holes"]])]
                    ),
                )
                for polygon in shape
            ]
        ),
    )


def test_geoparquet_export(spark, data, tmp_path):
    def build_expected_row(feature):
        name = (
            feature.stored["NAME"].decode(feature.set.charset, "replace")
            if "NAME" in feature.stored
            else None
        )
        if feature[GEOMETRY_COLUMN] is None:
            return feature.set.own_layer, *feature.origin, name, *[None] * 5
        family = feature.set.family
        wkb = encode_wkb(
            family, files.geometry(family, feature.paths, 3), 10 < feature.set.code < 20
        )
        return (
            feature.set.own_layer,
            *feature.origin,
            name,
            wkb.hex().upper(),
            *plane.box(plane.vertices(feature[GEOMETRY_COLUMN])),
        )

    layers = {
        shapefile.own_layer for shapefile in data.sets if shapefile.family != "none"
    }
    schema = (
        "own_layer string, file_path string, rec bigint, NAME string, wkb_hex string"
    )
    check(
        conversion.geoparquet_export(spark, data.folder, tmp_path),
        f"{schema}, x_min double, y_min double, x_max double, y_max double",
        [
            build_expected_row(feature)
            for feature in data.features()
            if feature.set.own_layer in layers
        ],
    )
    assert len(list(tmp_path.iterdir())) == len(layers)
    type_names = {1: "Point", 4: "MultiPoint", 5: "MultiLineString", 6: "MultiPolygon"}
    for path in tmp_path.glob("*/*"):
        table = parquet.read_table(path)
        geo_metadata = json.loads(table.schema.metadata[b"geo"])
        type_codes = {
            struct.unpack_from("<I", wkb, 1)[0]
            for wkb in known(table[geo_metadata["primary_column"]].to_pylist())
        }
        assert geo_metadata["version"] == "1.1.0"
        assert geo_metadata["columns"]["geometry"] == {
            "encoding": "WKB",
            "geometry_types": sorted(
                type_names[code % 1000] + " Z" * (code > 1000) for code in type_codes
            ),
            "crs": None,
            "covering": {
                "bbox": {
                    field.name: ["bbox", field.name] for field in table["bbox"].type
                }
            },
        }


def test_sheet_zip_packages(spark, data, tmp_path):
    counts_by_path = {
        shapefile.path: (
            len(shapefile.features),
            sum(
                len(plane.vertices(feature[GEOMETRY_COLUMN]))
                for feature in shapefile.features
                if feature[GEOMETRY_COLUMN]
            ),
            sum(len(known(feature.values.values())) for feature in shapefile.features),
        )
        for shapefile in data.sets
    }
    result_df = conversion.sheet_zip_packages(spark, data.folder, tmp_path)
    expected = []
    for file in data.table("archive_files"):
        (folder, separator, name), content = (
            file["file_path"].rpartition("/"),
            file["file_bytes"],
        )
        package_path = f"{folder}{separator}{re.split('[_ .]', name)[0]}.zip"
        digest = hashlib.sha256(content).hexdigest()
        expected.append(
            (
                package_path,
                name,
                len(content),
                digest,
                *counts_by_path.get(file["file_path"], [None] * 3),
            )
        )
        with zipfile.ZipFile(tmp_path / package_path) as zip_file:
            assert (zip_file.read(name), zip_file.getinfo(name).compress_type) == (
                content,
                zipfile.ZIP_DEFLATED,
            )
    schema = "package_path string, entry_name string, n_bytes bigint, sha256 string"
    check(
        result_df,
        f"{schema}, n_features bigint, n_vertices bigint, n_values bigint",
        expected,
    )


def test_reads_shapefiles_from_zip_and_reports_corrupt_zip_path(spark, tmp_path):
    def load_ids(path, **options):
        return sorted(
            rows(
                spark.read.format("shape")
                .options(**options)
                .load(str(path))
                .select("ID")
            )
        )

    mapsheaf.register(spark)
    with zipfile.ZipFile(tmp_path / "Z1.zip", "w") as zip_file:
        for record_id, stem in enumerate(("Z1_POI", "inner/Z1_SPOT")):
            for name, content in files.make_set(
                stem, [("ID", "N", 4)], [(record_id,)], 1, [[[[1, 2]]]]
            ).items():
                zip_file.writestr(name, content)
    files.save(tmp_path, files.make_set("Z2_POI", [("ID", "N", 4)], [(9,)]))
    assert load_ids(tmp_path / "Z1.zip") == [(0,), (1,)]
    assert load_ids(tmp_path / "*.zip", shapeType="SPOT") == [(1,)]
    assert load_ids(tmp_path, shapeType="POI", packages=True) == [(0,), (9,)]
    # Simulate corruption by truncating a valid ZIP file.
    files.save(tmp_path, {"Z3.zip": (tmp_path / "Z1.zip").read_bytes()[:-30]})
    assert load_ids(tmp_path) == [(9,)]
    with pytest.raises(Exception, match="Damaged package .*Z3.zip"):
        load_ids(tmp_path / "*.zip")


def test_sql_old_edition_report(spark, data):
    features_by_layer = {
        name: data.features(name)
        for name in ("P_AREA_ADMINISTRATION", ROAD_LAYER, "POI")
    }
    old_features = [
        (name, feature)
        for name, features in features_by_layer.items()
        for feature in features
        if edition(feature) and edition(feature) < "2023b"
    ]
    expected = []
    for key, group in group_by(
        old_features, lambda pair: (pair[1].set.region, edition(pair[1]))
    ).items():
        areas, links, pois = (
            [feature for name, feature in group if name == layer]
            for layer in features_by_layer
        )
        populations = known(area["POP"] for area in areas)
        oldest_survey = min(known(link["SURVEYED"] for link in links), default=None)
        n_categories = len(set(known(poi["CATEGORY"] for poi in pois)))
        total_population = sum(populations) if populations else None
        expected.append(
            (
                *key,
                len(areas),
                len(links),
                len(pois),
                total_population,
                oldest_survey,
                n_categories,
            )
        )
    schema = "region int, edition string, n_areas bigint, n_roads bigint, n_pois bigint, population bigint"
    schema += ", oldest_survey string, n_categories bigint"
    check(roads.sql_old_edition_report(spark, data.folder), schema, expected)


def test_stream_layer_mirror(spark, data):
    schema = "file_path string, rec bigint, region int, edition string, LINK_ID bigint, NAME string, CLASS bigint"
    check(
        streams.stream_layer_mirror(spark, data.folder),
        f"{schema}, SURFACE string, {GEOMETRY_COLUMN} {LINES_TYPE}",
        [
            (
                *feature.origin,
                feature.set.region,
                edition(feature),
                *feature.pick(f"LINK_ID NAME CLASS SURFACE {GEOMETRY_COLUMN}"),
            )
            for feature in data.features(ROAD_LAYER)
        ],
    )


@pytest.mark.parametrize(
    ("limit", "is_one_set"), [(100 + 30 * 88, True), (100 + 30 * 88 - 1, False)]
)
def test_compaction_splits_by_output_size(spark, tmp_path, limit, is_one_set):
    fields = [("LINK_ID", "N", 4)]
    lines = [[[[0.0, 0.0], [1.0, 1.0]]]] * 2
    shapefiles = (
        files.make_set(f"region=1/Z{n}_{ROAD_LAYER}", fields, [(n,)] * 2, 3, lines, [2])
        for n in range(30)
    )
    files.save(tmp_path / "archive_files", *shapefiles)
    session = spark.newSession()
    session.conf.set("spark.sql.adaptive.coalescePartitions.enabled", "false")
    assert (
        conversion.layer_compaction(
            session, str(tmp_path), tmp_path / "out", limit
        ).count()
        == 30
    )
    assert (len(list(tmp_path.glob("out/region=1/*.dbf"))) == 1) == is_one_set
