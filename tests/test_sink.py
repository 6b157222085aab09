"""Test the shape format's sink, verifying its output with an independently implemented reader."""

import datetime
import struct
from concurrent.futures import ThreadPoolExecutor
from decimal import Decimal

import pyarrow as pa
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from pyspark.sql.functions import assert_true, col, count, expr, lit, when
from pyspark.sql.types import LongType, StructType

from mapsheaf import finish_interrupted, read_layer, write_layer
from mapsheaf.plans import publishing
from mapsheaf.sources import attributes, dbf, publication, storage
from mapsheaf.sources.datasource import ShapeDataSource
from mapsheaf.sources.listing import ShapeSetSearch
from mapsheaf.sources.options import WriteOptions
from mapsheaf.sources.schema import field_metadata
from mapsheaf.sources.sink import ShapeStreamWriter, ShapeWriter
from mapsheaf.sources.volumes import SetFormat, stage_batches
from tests.support import files
from tests.support.awkward import write_edge_case_tables
from tests.support.compare import LINES_TYPE, MULTIPOINT, POINT, POLYGONS_TYPE, rows
from tests.support.dataset import GEOMETRY_COLUMN
from tests.support.memory import measure_peak_memory
from tests.support.plane import square

OPTIONS = WriteOptions("unused", truncate_text=True)


def read_published_ids(folder):
    tables = [
        files.parse_dbf(storage.read(f"{shape_set.location}.dbf"))[1]
        for shape_set in ShapeSetSearch(folder).sets()
    ]
    return sorted(int(record["id"]) for records in tables for _, record in records)


def layout(folder):
    return SetFormat(
        StructType().add("id", LongType()), WriteOptions(str(folder), encoding="UTF-8")
    )


def stage(writer, *ids):
    return [writer.write(iter([pa.record_batch({"id": [key]})])) for key in ids]


def fail_on_move(monkeypatch, failing_call):
    call_counter = iter(range(1, 1000))
    original_move = storage.move

    def flaky_move(source, target):
        if next(call_counter) == failing_call:
            raise OSError("the store is away")
        original_move(source, target)

    monkeypatch.setattr(storage, "move", flaky_move)


def fail_commit_once(monkeypatch, completed_rounds, error):
    """Make a commit raise ``error`` once, after ``completed_rounds`` (0, 1 or 2) rounds of file moves."""
    call_counter = iter(range(1, 9))
    original_move_in_tasks = publication._move_in_tasks

    def flaky_move_in_tasks(*args, **kwargs):
        call_number = next(call_counter)
        if (call_number, completed_rounds) != (1, 0):
            original_move_in_tasks(*args, **kwargs)
        if call_number == max(completed_rounds, 1):
            raise error

    monkeypatch.setattr(publication, "_move_in_tasks", flaky_move_in_tasks)


def test_default_fields(spark, tmp_path):
    row = ("é", -(2**63), 7, 0.1, True, datetime.date(1969, 12, 31), Decimal("-0.25"))
    schema = "s string, l bigint, i int, d double, b boolean, day date, m decimal(2,2)"
    write_layer(spark.createDataFrame([row, [None] * 7], schema).coalesce(1), tmp_path)
    (dbf_path,) = tmp_path.iterdir()
    fields, records = files.parse_dbf(dbf_path.read_bytes())
    assert [field[1:] for field in fields] == [
        ("C", 254, 0),
        ("N", 20, 0),
        ("N", 11, 0),
        ("F", 24, 15),
        ("L", 1, 0),
        ("D", 8, 0),
        ("N", 5, 2),
    ]
    assert list(records[0][1].values()) == [
        b"\xe9",
        b"-9223372036854775808",
        b"7",
        b"0.100000000000000",
        b"T",
        b"19691231",
        b"-0.25",
    ]
    assert list(records[1][1].values()) == [b"", b"", b"", b"", b"?", b"", b""]


@pytest.mark.parametrize(
    ("code", "data_type"),
    [(11, POINT), (18, MULTIPOINT), (13, LINES_TYPE), (15, POLYGONS_TYPE)],
)
def test_z_records_match_shapefile_spec(spark, tmp_path, code, data_type):
    ring = [[*vertex, float(index % 4)] for index, vertex in enumerate(square(1, 2, 3))]
    paths = {11: [ring[1:2]], 18: [ring], 13: [ring[:2], ring[2:]], 15: [ring]}[code]
    shapes = [(None,), (files.geometry(files.get_shape_family(code), paths, 3),)]
    write_layer(
        spark.createDataFrame(shapes, f"{GEOMETRY_COLUMN} {data_type}").coalesce(1),
        tmp_path,
        dimensions=3,
    )
    z_values = [vertex[2] for path in paths for vertex in path]
    for extension, expected in zip(
        (".shp", ".shx"), files.make_shp(code, [None, paths])
    ):
        assert (
            next(tmp_path.glob(f"*{extension}")).read_bytes()
            == expected[:68]
            + struct.pack("<2d", min(z_values), max(z_values))
            + expected[84:]
        )


@settings(deadline=None, database=None)
@given(st.lists(st.floats(allow_nan=False, allow_infinity=False), min_size=1))
def test_finite_floats_round_trip_through_default_field(values):
    field = dbf.Field("V", "F", 24, 15)
    assert [
        float(bytes(cell))
        for cell in attributes.encode(pa.array(values), field, OPTIONS)
    ] == values


@settings(deadline=None, database=None, max_examples=500)
@given(
    st.from_regex(
        r"-?([0-9]{1,4}\.?[0-9]{0,3}|\.[0-9]{1,6})(e-?[0-9]{1,2})?", fullmatch=True
    ),
    st.integers(0, 3),
)
def test_parsed_float_round_trips_within_original_field_width(raw_value, decimals):
    (cell,) = attributes.encode(
        pa.array([float(raw_value)]),
        dbf.Field("V", "F", len(raw_value), decimals),
        OPTIONS,
    )
    assert files.decode(bytes(cell).strip(), files.Field("V", "F", 0)) == float(
        raw_value
    )


@settings(deadline=None, database=None)
@given(
    st.lists(st.text(), min_size=1),
    st.sampled_from(["UTF-8", "Shift_JIS", dbf.LATIN_1]),
)
def test_text_is_truncated_at_character_boundaries(texts, encoding):
    cells = attributes.encode(
        pa.array(texts),
        dbf.Field("V", "C", 7, 0),
        WriteOptions("", encoding=encoding, truncate_text=True),
    )
    for text, actual in zip(texts, dbf.decode_text(cells, encoding).to_pylist()):
        while len(text.encode(encoding, "replace")) > 7:
            text = text[:-1]
        assert actual == text.encode(encoding, "replace").decode(encoding).strip(" \0")


@pytest.mark.parametrize(
    ("expression", "options", "message"),
    [
        ("1 AS eleven_long", {}, "must be 1 to 10 bytes"),
        ("array(1) AS nested", {}, "Cannot write column nested"),
        ("repeat('x', 255) AS long", {}, "doesn't fit the 254 bytes"),
        (
            f"named_struct('point', array(1d, 2d)) AS {GEOMETRY_COLUMN}",
            {"dimensions": 3},
            "without a height",
        ),
        ("'../outside' AS __set__", {}, "not a path inside the folder"),
    ],
)
def test_rejects_invalid_columns_and_values(
    spark, tmp_path, expression, options, message
):
    with pytest.raises(Exception, match=message):
        write_layer(spark.sql(f"SELECT {expression}"), tmp_path / "layer", **options)
    assert not list(tmp_path.rglob("*.dbf"))


def test_save_modes_and_failed_overwrite(spark, tmp_path):
    (tmp_path / "notes.txt").write_text("not ours")
    write_layer(spark.range(3), tmp_path, "L")
    before = {path: path.read_bytes() for path in tmp_path.iterdir()}
    with pytest.raises(FileExistsError):
        write_layer(spark.range(9), tmp_path, "L")
    write_layer(spark.range(9), tmp_path, "L", mode="ignore")
    write_layer(spark.range(3, 5), tmp_path, "L", mode="append")
    assert {path: path.read_bytes() for path in before} == before

    overflowing_df = spark.range(95, 101, numPartitions=6).withMetadata(
        "id", field_metadata("N", 2)
    )
    with pytest.raises(Exception, match="100 doesn't fit"):
        write_layer(overflowing_df, tmp_path, "L", mode="overwrite")
    assert read_published_ids(tmp_path) == [0, 1, 2, 3, 4]

    write_layer(spark.range(0), tmp_path, "L", mode="overwrite")
    assert rows(read_layer(spark, tmp_path, "L"), "id bigint") == []
    assert read_published_ids(tmp_path / "_superseded") == [0, 1, 2, 3, 4]
    assert (tmp_path / "notes.txt").exists()


def test_named_set_is_split_only_when_it_exceeds_max_file_size(spark, tmp_path):
    set_name = when(col("id") < 10, "small/S").otherwise("large/L").alias("__set__")
    points_df = spark.range(1000).select(
        "id",
        expr(f"named_struct('point', array(1d, 2d)) AS {GEOMETRY_COLUMN}"),
        set_name,
    )
    sizes_df = points_df.groupBy("__set__").agg((count("*") * 28).alias("n_bytes"))
    write_layer(points_df, tmp_path, "P", set_bytes=sizes_df, maxFileBytes=5000)
    assert len(list(tmp_path.glob("small/SV*_P.dbf"))) == 1
    assert max(path.stat().st_size for path in tmp_path.glob("large/*")) <= 5000
    assert sorted(rows(read_layer(spark, tmp_path))) == [
        (key, {"point": [1.0, 2.0]}) for key in range(1000)
    ]


def test_partition_columns_round_trip_through_folder_names(spark, tmp_path):
    expected = [(1, 7, "a/b c+é"), (2, 7, ".."), (3, None, None)]
    write_layer(
        spark.createDataFrame(expected, "id bigint, zone int, firm string"),
        tmp_path,
        partition_by=["zone", "firm"],
    )
    assert (
        sorted(rows(read_layer(spark, tmp_path), "id bigint, zone int, firm string"))
        == expected
    )


def test_writes_from_inactive_session_and_other_threads(spark, tmp_path):
    write_layer(spark.range(1), tmp_path)
    write_layer(spark.newSession().range(1, 2), tmp_path, mode="append")
    with ThreadPoolExecutor() as pool:
        pool.submit(write_layer, spark.range(2, 3), tmp_path, mode="append").result()
    assert read_published_ids(tmp_path) == [0, 1, 2]


def test_uncommitted_task_attempt_output_is_not_published(tmp_path):
    writer = ShapeWriter(layout(tmp_path), overwrite=False)
    stage(writer, 1)
    writer.commit(stage(writer, 1, 2))
    assert read_published_ids(tmp_path) == [1, 2]


def test_writes_and_reads_via_filesystem_uri():
    folder = "mock:///maps/layer"
    for ids in (range(40), range(100, 140)):
        writer = ShapeWriter(layout(folder), overwrite=True)
        writer.commit(stage(writer, *ids))
    source = ShapeDataSource({"path": f"{folder}/*.dbf"})
    reader = source.reader(source.schema())
    batches = [
        batch for partition in reader.partitions() for batch in reader.read(partition)
    ]
    assert sorted(pa.Table.from_batches(batches)["id"].to_pylist()) == list(
        range(100, 140)
    )


@pytest.mark.parametrize("failing_move", range(1, 7))
def test_failed_commit_is_rolled_back(tmp_path, monkeypatch, failing_move):
    writer = ShapeWriter(layout(tmp_path), overwrite=True)
    writer.commit(stage(writer, 1))
    messages = stage(writer, 2, 3)
    fail_on_move(monkeypatch, failing_move)
    with pytest.raises(OSError, match="the store is away"):
        writer.commit(messages)
    assert read_published_ids(tmp_path) == [1]


@pytest.mark.parametrize("failing_move", range(1, 7))
def test_replayed_stream_batch_is_published_exactly_once(
    tmp_path, monkeypatch, failing_move
):
    (tmp_path / "metadata").write_text("the identity of a stream")
    writer = ShapeStreamWriter(layout(tmp_path), str(tmp_path))
    messages = stage(writer, 1, 2)
    fail_on_move(monkeypatch, failing_move)
    try:
        writer.commit(messages, 0)
    except OSError:
        writer.abort(messages, 0)
    assert all(shape_set.has_cpg for shape_set in ShapeSetSearch(tmp_path).sets())
    monkeypatch.undo()
    writer.commit(stage(writer, 2, 1), 0)
    writer.commit(stage(writer, 3), 1)
    assert read_published_ids(tmp_path) == [1, 2, 3]


@pytest.mark.parametrize("rounds_done", [1, 2])
@pytest.mark.parametrize(
    ("failure", "left"), [(OSError, [0, 1]), (SystemExit, [5, 6, 7])]
)
def test_distributed_commit_rolls_back_on_error_and_rolls_forward_after_crash(
    spark, tmp_path, monkeypatch, rounds_done, failure, left
):
    write_layer(spark.range(2), tmp_path)
    fail_commit_once(monkeypatch, rounds_done, failure)
    with pytest.raises(failure):
        write_layer(spark.range(5, 8), tmp_path, mode="overwrite")
    finish_interrupted(spark, tmp_path)
    assert read_published_ids(tmp_path) == left
    assert not (tmp_path / publication.COMMIT_MARKER_FILE).exists()


def test_two_layers_are_published_atomically(spark, tmp_path, monkeypatch):
    def fail_on_2d_layer(df, path, layer, **options):
        write_layer(
            df.where(assert_true(lit(layer == "PLACES3D"), "stopped").isNull()),
            path,
            layer,
            **options,
        )

    write_layer(spark.range(2), tmp_path / "out")
    before = set((tmp_path / "out").iterdir())
    monkeypatch.setattr(publishing, "write_layer", fail_on_2d_layer)
    with pytest.raises(Exception, match="stopped"):
        publishing.point_z_layer_write(
            spark, str(write_edge_case_tables(tmp_path)), tmp_path / "out"
        )
    assert set((tmp_path / "out").iterdir()) == before


@pytest.mark.parametrize("rounds_done", [0, 1, 2])
@pytest.mark.parametrize(("failure", "left"), [(OSError, "old"), (SystemExit, "new!")])
def test_interrupted_overwrite_of_same_file_name_loses_no_data(
    spark, tmp_path, monkeypatch, rounds_done, failure, left
):
    (tmp_path / "a.zip").write_text("old")
    fail_commit_once(monkeypatch, rounds_done, failure)
    with pytest.raises(failure), publication.publishing(spark, tmp_path) as transaction:
        storage.write(f"{transaction.staging}/draft", b"new!")
        transaction.displace_files(".zip")
        transaction.add(
            spark.createDataFrame(
                [(f"{transaction.staging}/draft", f"{tmp_path}/a.zip")],
                publication.MOVES_SCHEMA,
            )
        )
    finish_interrupted(spark, tmp_path)
    assert (tmp_path / "a.zip").read_text() == left
    assert [path.read_text() for path in tmp_path.glob("_superseded/*/a.zip")] == [
        "old"
    ] * (left != "old")


def test_large_sets_are_fully_written_with_bounded_memory(spark, tmp_path):
    set_format = SetFormat(
        StructType.fromDDL(f"NAME string, {GEOMETRY_COLUMN} {POINT}"),
        WriteOptions("unused", max_file_bytes=20 << 20),
    )
    ids = range(100_000)
    points = pa.table(
        {
            "NAME": list(map(str, ids)),
            GEOMETRY_COLUMN: [{"point": [float(n), -1.0]} for n in ids],
        }
    )
    staged_sets, peak_bytes = measure_peak_memory(
        lambda: stage_batches(points.to_batches(1000), set_format, str(tmp_path))
    )
    assert len(staged_sets) == 2 and peak_bytes < 10 << 20

    names, all_xs = [], []
    for staged_set in staged_sets:
        _, bbox, shapes = files.parse_shp(
            content := storage.read(f"{staged_set.location}.shp")
        )
        index_entries = [(offset, length) for offset, length, _ in shapes]
        xs = [paths[0][0][0] for *_, paths in shapes]
        assert tuple(bbox) == (xs[0], -1, xs[-1], -1)
        assert (
            list(
                struct.iter_unpack(
                    ">2i", storage.read(f"{staged_set.location}.shx")[100:]
                )
            )
            == index_entries
        )
        assert [
            struct.unpack_from(">i", content, 2 * offset)[0]
            for offset, _ in index_entries
        ] == [*range(1, len(xs) + 1)]
        names += [
            int(record["NAME"])
            for _, record in files.parse_dbf(
                storage.read(f"{staged_set.location}.dbf")
            )[1]
        ]
        all_xs += xs
    assert names == all_xs == list(ids)
