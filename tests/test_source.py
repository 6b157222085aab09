"""Tests for reading the shape format from hand-built binary files. All corruption cases are synthetic."""

import struct

import pyarrow as pa
import pytest
from pyspark.sql.functions import col

import mapsheaf
from mapsheaf.model import CorruptFileError
from mapsheaf.sources import catalog, chunks, layers, listing
from tests.support import files
from tests.support.compare import check, rows, assert_rows_equal
from tests.support.dataset import GEOMETRY_COLUMN
from tests.support.files import make_dbf, make_set, make_shp, save
from tests.support.plane import polygon, square

ID = [("ID", "N", 9)]
POINT = [[[1.0, 2.0]]]
LINE = [[[0.0, 0.0], [1.0, 1.0]]]


@pytest.fixture
def shape(spark):
    mapsheaf.register(spark)
    return lambda **options: spark.read.format("shape").options(**options)


def make_set_with_ids(stem, *ids, code=None, shape=None):
    return make_set(stem, ID, [(key,) for key in ids], code, [shape] * len(ids))


def values(df, column="ID"):
    return sorted(row[0] for row in rows(df.select(column)))


def test_layer_option_has_case_insensitive_key_and_matches_case_sensitive_suffix(
    shape, tmp_path
):
    stems = ["A_ROAD", "A_MAIN_ROAD", "ROAD", "A_road", "A_ROAD_RULES"]
    folder = save(
        tmp_path, *(make_set_with_ids(stem, i) for i, stem in enumerate(stems))
    )
    save(
        tmp_path,
        {
            "B_ROAD.DBF": make_dbf(ID, [(8,)]),
            "C_ROAD.shp": make_shp(1, [POINT])[0],
            "A_ROAD.prj": b"",
        },
    )
    assert values(shape(shapetype="ROAD").load(f"{folder}/*.dbf")) == [0, 1]
    assert values(shape(SHAPETYPE="road").load(folder)) == [3]
    assert values(shape().load(folder)) == [0, 1, 2, 3, 4]
    with pytest.raises(Exception, match="No dbf file found"):
        shape(shapeType="RAIL").load(folder)


def test_loads_files_directories_globs_and_uris(shape, tmp_path):
    folder = save(
        tmp_path / "my maps",
        make_set_with_ids("a/X", 1),
        make_set_with_ids("b/Y", 2),
        make_set_with_ids("c[1]/d/Z", 3),
        make_set_with_ids("_old/X", 4),
    )
    assert values(shape().load(f"file://{folder}")) == [1, 2, 3]
    assert values(shape().load(f"{folder}/{{a,b,missing}}")) == [1, 2]
    assert values(
        shape().load([f"{folder}/a/X.dbf", f"{folder}/[a-b]/?.dbf", f"{folder}/c[1]"])
    ) == [1, 1, 2, 3]
    with pytest.raises(Exception, match="Path does not exist"):
        shape().load(f"{folder}/missing")


def test_sql_view_supports_repeated_actions(spark, shape, tmp_path):
    folder = save(
        tmp_path, make_set_with_ids("A_ROAD", 1, 2, 3), make_set_with_ids("A_RAIL", 9)
    )
    spark.sql(
        f"CREATE OR REPLACE TEMPORARY VIEW links USING shape OPTIONS (path '{folder}', shapeType 'ROAD')"
    )
    view_df = spark.table("links")
    assert [view_df.count(), view_df.where("ID = 1").count(), view_df.count()] == [
        3,
        1,
        3,
    ]


@pytest.mark.parametrize(
    ("field", "stored", "decoded"),
    [
        (
            ("N", 20),
            ["+007", "-5", "", "1.0", "**", "1 2", "+-1", str(-(2**63)), str(2**63)],
            [7, -5, *[None] * 5, -(2**63), None],
        ),
        (
            ("F", 9),
            ["50", ".75", "5.", "-2.2E-02", "+4.5", "1,5", "NaN", ".", "1e"],
            [50.0, 0.75, 5.0, -0.022, 4.5, *[None] * 4],
        ),
        (("L", 1), "TyFn?1 ", ["true", "true", "false", "false", None, None, None]),
        (
            ("D", 8),
            ["20220301", "20220230", "19000229", "20221301", "00000101", ""],
            ["2022-03-01", *[None] * 5],
        ),
        (
            ("C", 5),
            [b"\0 \xe9 \0", b"", b"\xa0a\t", b"a\0b"],
            ["é", "", "\xa0a\t", "a\0b"],
        ),
        (("M", 4), ["007"], ["007"]),
        (("C", 0), [""], [""]),
    ],
)
def test_decodes_dbf_field_values(shape, tmp_path, field, stored, decoded):
    folder = save(
        tmp_path, make_set("T", [("V", *field)], [(value,) for value in stored])
    )
    assert [row[0] for row in rows(shape().load(folder))] == decoded


@pytest.mark.parametrize("base", [1, 3, 5, 8])
def test_reads_xy_z_and_m_variants_as_same_geometry_type(shape, tmp_path, base):
    ring = [[*vertex, 9.0] for vertex in square(1, 2, 3)]
    paths = {1: [ring[:1]], 3: [ring[:2], ring[2:]], 5: [ring], 8: [ring]}[base]
    variants = [
        (base, False),
        (base + 10, False),
        (base + 10, True),
        (base + 20, False),
        (base + 20, True),
    ]
    for code, has_measures in variants:
        save(
            tmp_path,
            make_set(
                f"S{code}{has_measures}",
                ID,
                [(code,), (0,), (code,)],
                code,
                [paths, None, paths],
                measures=has_measures,
            ),
        )
    for dimensions in (2, 3):
        expected = [
            (
                code,
                files.geometry(
                    files.SHAPE_FAMILIES[base],
                    paths,
                    dimensions if code == base + 10 else 2,
                ),
            )
            for code, _ in variants
        ]
        check(
            shape(dimensions=dimensions).load(str(tmp_path)),
            None,
            expected * 2 + [(0, None)] * 5,
        )


def test_assigns_holes_to_smallest_enclosing_shell(shape, tmp_path):
    outer_shell = square(0, 0, 9)
    outer_hole = square(1, 1, 7, False)
    inner_shell = square(2, 2, 5)
    inner_hole = square(2, 2, 1, False)
    orphan_hole = square(8, 8, 2, False)
    folder = save(
        tmp_path,
        make_set_with_ids(
            "P",
            1,
            code=5,
            shape=[inner_hole, orphan_hole, outer_shell, inner_shell, outer_hole],
        ),
    )
    assert values(shape().load(folder), GEOMETRY_COLUMN) == [
        [
            polygon(orphan_hole),
            polygon(outer_shell, outer_hole),
            polygon(inner_shell, inner_hole),
        ]
    ]


def test_schemas_merge_by_name_in_order_of_first_occurrence(shape, tmp_path):
    folder = save(
        tmp_path,
        make_set("A", [("V", "N", 6), ("W", "N", 3)], [("07", 1)], 1, [POINT]),
        make_set(
            "B",
            [("w", "C", 2), ("W", "N", 8, 2), ("V", "N", 12, 2)],
            [("x", "2.5", "3")],
        ),
        make_set("C", [("V", "C", 8)], [("07",)], 31, [LINE]),
        make_set("D", [("LATE", "D", 8)], [], 0),
    )
    df = shape().load(folder)
    expected = [
        ("7", 1.0, {"point": [1.0, 2.0]}, None, None),
        ("3.0", 2.5, None, "x", None),
        ("07", None, None, None, None),
    ]
    check(
        df,
        f"V string, W double, {GEOMETRY_COLUMN} struct<point:array<double>>, w_2 string, LATE string",
        expected,
    )
    assert df.schema["LATE"].metadata == {
        "fieldLength": 8,
        "decimalCount": 0,
        "fieldType": 68,
    }
    assert df.schema["W"].metadata == {
        "fieldLength": 3,
        "decimalCount": 0,
        "fieldType": 78,
        "widenedField": "N(8,2)",
    }


def test_mixed_geometry_families_require_opt_in(shape, tmp_path):
    folder = save(
        tmp_path,
        make_set_with_ids("A", 1, code=1, shape=POINT),
        make_set_with_ids("B", 2, code=3, shape=LINE),
    )
    with pytest.raises(Exception, match="point in A.dbf and polyline in B.dbf"):
        shape().load(folder)
    with pytest.raises(Exception, match="B.dbf as point"):
        shape().schema(f"{GEOMETRY_COLUMN} struct<point:array<double>>").load(
            folder
        ).collect()
    assert shape(geometry=False).load(folder).columns == ["ID"]
    check(
        shape(mixedGeometry=True).load(folder),
        None,
        [(1, {"point": POINT[0][0]}, None), (2, None, {"lines": LINE})],
    )


def test_explicit_schema_with_lossy_or_unsupported_casts(shape, tmp_path):
    folder = save(
        tmp_path,
        make_set(
            "T",
            [("BIG", "N", 12), ("HALF", "N", 4, 1)],
            [(3_000_000_000, "1.5"), (1, "2.0")],
        ),
    )
    for schema in ("BIG int", "HALF bigint"):
        with pytest.raises(Exception, match="T.dbf doesn't fit"):
            shape().schema(schema).load(folder).collect()
    check(
        shape(strictCasts=False).schema("BIG int, HALF int").load(folder),
        None,
        [(None, None), (1, 2)],
    )
    with pytest.raises(Exception, match="Cannot read column BIG as map"):
        shape().schema("BIG map<int, int>").load(folder).collect()


def test_skipping_deleted_records_preserves_record_numbers_and_geometry_alignment(
    shape, tmp_path
):
    folder = save(
        tmp_path,
        make_set(
            "x/Z1_POI",
            ID,
            [(1,), (2,), (3,)],
            1,
            [[[[n, n]]] for n in (1, 2, 3)],
            deleted=[2],
        ),
    )
    check(
        shape(featureId=True).load(folder),
        None,
        [(n, {"point": [n * 1.0] * 2}, f"Z1_POI.{n}") for n in (1, 3)],
    )
    assert values(shape(limitPerSet=2).load(folder)) == [1, 3]
    assert values(shape(includeDeleted=True).load(folder).where("__deleted__")) == [2]


@pytest.mark.parametrize("index", ["right", "missing", "stale"])
def test_rows_do_not_depend_on_file_partitioning(shape, tmp_path, index):
    lines = [
        [[[float(key), float(step)] for step in range(2 + key % 5)]]
        for key in range(300)
    ]
    set_files = make_set(
        "BIG", ID, [(key,) for key in range(300)], 3, lines, deleted=[1, 150]
    )
    set_files["BIG.shx"] = {
        "right": set_files["BIG.shx"],
        "missing": None,
        "stale": make_shp(3, lines[1:200])[1],
    }[index]
    df = shape(maxPartitionBytes=5000, provenance=True).load(
        save(tmp_path, {name: data for name, data in set_files.items() if data})
    )
    assert df.rdd.getNumPartitions() > 5
    check(
        df,
        None,
        [
            (key, {"lines": lines[key]}, "BIG.dbf", key + 1)
            for key in range(300)
            if key not in (0, 149)
        ],
    )


CORRUPTION_CASES = {
    "cut table": (".dbf", lambda data: data[:-5]),
    "cut header": (".dbf", lambda data: data[:40]),
    "wrong widths": (".dbf", lambda data: data[:48] + b"\x08" + data[49:]),
    "repeated names": (".dbf", lambda data: make_dbf(ID * 2, [(1, 1), (2, 2)])),
    "cut shapes": (".shp", lambda data: data[:-8]),
    "no shapefile": (".shp", lambda data: bytes(len(data))),
    "fewer shapes": (".shp", lambda data: make_shp(3, [LINE])[0]),
    "more shapes": (".shp", lambda data: make_shp(3, [LINE] * 3)[0]),
    "other type": (".shp", lambda data: data[:108] + struct.pack("<i", 5) + data[112:]),
    "too many vertices": (
        ".shp",
        lambda data: data[:148] + struct.pack("<i", 2**31 - 1) + data[152:],
    ),
    "overlong record": (
        ".shp",
        lambda data: data[:104] + struct.pack(">i", 999) + data[108:],
    ),
}


@pytest.mark.parametrize("kind", CORRUPTION_CASES)
def test_corrupt_set_raises_error_with_file_name(spark, tmp_path, kind):
    (extension, corrupt), set_files = CORRUPTION_CASES[kind], make_set_with_ids(
        "Z2_BAD", 1, 2, code=3, shape=LINE
    )
    folder = save(
        tmp_path,
        make_set_with_ids("Z1_GOOD", 1, code=3, shape=LINE),
        set_files,
        {f"Z2_BAD{extension}": corrupt(set_files[f"Z2_BAD{extension}"])},
    )
    with pytest.raises(Exception, match="Damaged set .*Z2_BAD.dbf"):
        mapsheaf.read_layer(spark, folder).collect()


def test_integrity_check_reports_all_corrupt_sets_without_raising(spark, tmp_path):
    for kind, (extension, corrupt) in CORRUPTION_CASES.items():
        set_files = make_set_with_ids(kind, 1, 2, code=3, shape=LINE)
        save(
            tmp_path,
            set_files,
            {kind + extension: corrupt(set_files[kind + extension])},
            make_set_with_ids("good", 1, 2, code=3, shape=LINE),
        )
    report_df = catalog.with_integrity_check(catalog.find_sets(spark, tmp_path)).select(
        "file_path", "n_features", "damage"
    )
    results_by_file = {row[0]: row[1:] for row in rows(report_df)}
    assert results_by_file.pop("good.dbf") == (2, None)
    assert results_by_file["fewer shapes.dbf"] == (
        None,
        "the .shp has fewer records than the .dbf",
    )
    assert {name for name, (_, error) in results_by_file.items() if error} == {
        f"{kind}.dbf" for kind in CORRUPTION_CASES
    }


def test_reads_attributes_without_opening_shp_file(spark, tmp_path):
    folder = save(tmp_path, make_set_with_ids("A", 1), {"A.shp": b"not a shapefile"})
    assert rows(mapsheaf.read_layer(spark, folder, columns=["ID"])) == [(1,)]


def test_partition_filter_prunes_directories(spark, tmp_path):
    folder = save(
        tmp_path,
        make_set_with_ids("zone=9/by=a%20b/X", 1),
        make_set_with_ids("zone=10/by=7/X", 2),
        make_set_with_ids("Y", 3),
    )
    check(
        mapsheaf.read_layer(spark, folder),
        "ID bigint, zone int, by string",
        [(1, 9, "a b"), (2, 10, "7"), (3, None, None)],
    )
    assert (
        rows(
            mapsheaf.read_layer(spark, folder, partition_filter="zone > 99"),
            "ID bigint, zone int, by string",
        )
        == []
    )
    save(tmp_path, {"zone=10/by=7/X.dbf": b"not a table"})
    assert values(
        mapsheaf.read_layer(
            spark, folder, schema="ID int", partition_filter=col("zone") < 10
        )
    ) == [1]


def test_distributed_planning_matches_local_planning(spark, tmp_path, monkeypatch):
    for i in range(12):
        fields = [*ID, (f"F{i % 3}", "N", 5, i % 2)]
        save(
            tmp_path,
            make_set(
                f"a={i % 4}/{'deep/' * (i % 3)}Z{i}_L",
                fields,
                [(i, 1)] * 9,
                3,
                [LINE] * 9,
            ),
        )
    local_df = mapsheaf.read_layer(spark, tmp_path, "L", provenance=True)
    monkeypatch.setattr(listing, "LOCAL_FOLDER_LIMIT", 2)
    monkeypatch.setattr(layers, "LOCAL_HEADER_LIMIT", 0)
    mapsheaf.create_view(
        spark, "planned", str(tmp_path), "L", provenance=True, maxPartitionBytes=900
    )
    assert spark.table("planned").schema == local_df.schema
    assert_rows_equal(rows(spark.table("planned")), rows(local_df))
    assert catalog.find_sets(spark, f"{tmp_path}/*/deep/*.dbf").count() == 4


def test_large_directory_is_listed_once_by_spark_task(spark, tmp_path, monkeypatch):
    save(
        tmp_path,
        *(
            make_set_with_ids(f"Z{key}.v2_L", key, code=1, shape=POINT)
            for key in range(40)
        ),
        make_set_with_ids("more/Z_L", 40),
    )
    monkeypatch.setattr(listing, "LOCAL_ENTRY_LIMIT", 25)
    assert listing.ShapeSetSearch(tmp_path).first_steps().sets == []
    check(
        mapsheaf.read_layer(spark, tmp_path, "L"),
        None,
        [(key, {"point": POINT[0][0]} if key < 40 else None) for key in range(41)],
    )


def test_reader_handles_shape_larger_than_chunk_and_closes_files_on_early_exit(
    monkeypatch,
):
    monkeypatch.setattr(chunks, "CHUNK_BYTES", 100)
    dbf_bytes = make_dbf(ID, [(1,), (2,), (3,)])
    shp_bytes = make_shp(3, [LINE, [LINE[0] * 50], LINE])[0]
    assert (
        b"".join(
            chunk.shapes
            for chunk in chunks.ShapeSetReader(
                "", *map(pa.BufferReader, (dbf_bytes, shp_bytes))
            ).chunks()
        )
        == shp_bytes[100:]
    )

    reader = chunks.ShapeSetReader("", *map(pa.BufferReader, (dbf_bytes, shp_bytes)))
    chunk_iter = reader.chunks()
    next(chunk_iter)
    chunk_iter.close()
    assert reader.dbf_file.closed and reader.shp_file.closed
    with pytest.raises(CorruptFileError):
        next(chunks.ShapeSetReader("", pa.BufferReader(b"")).chunks())


@pytest.mark.parametrize(
    "options",
    [{"dimensions": 4}, {"bbox": "1,2,3"}, {"limitPerSet": 0}, {"featureId": "yes"}],
)
def test_rejects_invalid_options(spark, tmp_path, options):
    with pytest.raises(ValueError, match=f"Option {next(iter(options))}"):
        mapsheaf.read_layer(spark, tmp_path, **options)
