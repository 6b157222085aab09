"""Test that a task's peak memory usage doesn't grow with the size of its input partition."""

import hashlib
import zipfile
from unittest.mock import Mock

import pandas as pd
from pyspark.sql.functions import (
    array,
    col,
    format_string,
    inline,
    lit,
    lpad,
    size,
    struct,
    timestamp_seconds,
)
from pyspark.sql.types import StructType

from mapsheaf.model import CELLS, GEOMETRY
from mapsheaf.plans import streams
from mapsheaf.sources import deliveries, packages
from mapsheaf.sources.listing import ShapeSetSearch
from mapsheaf.sources.options import ReadOptions
from mapsheaf.sources.packed import write_files
from mapsheaf.sources.scan import Scan, Split
from mapsheaf.sources.schema import virtual_schema
from mapsheaf.streaming import pairing
from tests.support import files
from tests.support.compare import POINT
from tests.support.memory import track_batch_sizes, measure_peak_memory

MB = 1 << 20


def test_write_files_uses_small_arrow_batches(spark, tmp_path, monkeypatch):
    get_batch_sizes = track_batch_sizes(spark, monkeypatch, tmp_path / "batches")
    path = format_string("%d/%d.txt", col("id") % 7, "id")
    content = lpad(col("id").cast("string"), 50_000, " ")
    write_files(
        spark.range(200, numPartitions=1).select(path, content), tmp_path / "out"
    )
    assert max(get_batch_sizes()) < 2 * MB
    assert all(
        (tmp_path / f"out/{n % 7}/{n}.txt").read_text() == f"{n:50000}"
        for n in range(200)
    )


def test_large_dbf_is_decoded_with_bounded_memory(tmp_path):
    files.save(
        tmp_path, files.make_set("A", [("TEXT", "C", 250)], [("x" * 250,)] * 40_000)
    )
    scan = Scan(virtual_schema(CELLS), ReadOptions())
    splits = list(map(Split, ShapeSetSearch(tmp_path).sets()))
    # Warm up with one batch so that lazy imports don't count towards peak memory.
    next(scan.batches(splits))
    n_rows, peak_bytes = measure_peak_memory(
        lambda: sum(map(len, scan.batches(splits)))
    )
    assert n_rows == 40_000 and peak_bytes < 8 * MB


def make_upload_log(spark, n_sets):
    """Build a synthetic upload log in which every delivery updates the same 200 road links."""
    fields = [("LINK_ID", "N", 12), ("NAME", "C", 250), ("EDIT", "C", 1)]
    file_set = files.make_set(
        "Z1_ROAD_CHANGE",
        fields,
        [(n, "x", "U") for n in range(200)],
        3,
        [[[[0, 0], [1, 1]]]] * 200,
    )
    file_structs = (
        struct(lit(name).alias("file_name"), lit(data).alias("file_bytes"))
        for name, data in file_set.items()
    )
    timestamp_cols = (
        timestamp_seconds("id").alias(name) for name in ("issued_at", "arrived_at")
    )
    ids_df = spark.range(n_sets, numPartitions=1)
    return ids_df.select(
        col("id").alias("delivery_id"), *timestamp_cols, inline(array(*file_structs))
    )


def test_delivery_stream_uses_small_arrow_batches(spark, tmp_path, monkeypatch):
    make_upload_log(spark, 100).write.parquet(f"{tmp_path}/delivery_files.parquet")
    get_batch_sizes = track_batch_sizes(spark, monkeypatch, tmp_path / "batches")
    links_df = streams.stream_road_upsert(spark, str(tmp_path)).select(
        "LINK_ID", "delivery_id", "n_edits"
    )
    assert sorted(links_df.collect()) == [(n, 99, 100) for n in range(200)]
    assert max(get_batch_sizes()) < 2 * MB


def test_incomplete_set_emits_row_so_state_is_flushed():
    input_pdf = pd.DataFrame(
        {"ending": ["dbf"], "file_bytes": [b"x"], "issued": [1], "arrived": [2]}
    )
    state = Mock(exists=False)
    (output_pdf,) = pairing._pair_set_files((1, "Z1_POI"), iter([input_pdf]), state)
    assert output_pdf["is_ready"].tolist() == [False]
    state.update.assert_called_once_with(("dbf", b"x", 1, 2))


def test_large_delivery_batch_is_fully_validated_and_read(spark):
    valid_sets_df = deliveries.sound(
        deliveries.check_sets(
            deliveries.pair_files(make_upload_log(spark, 100)).coalesce(1)
        )
    )
    assert (
        deliveries.with_record_index(valid_sets_df)
        .where(size("records") == 200)
        .count()
        == 100
    )
    features_df = deliveries.read_features(
        valid_sets_df, "LINK_ID bigint", ["delivery_id"]
    )
    assert sorted(features_df.collect()) == [
        (delivery_id, n + 1, n) for delivery_id in range(100) for n in range(200)
    ]


def test_large_zip_entries_are_read_and_hashed_with_bounded_memory(spark, tmp_path):
    x_coords = range(80_000)
    file_set = files.make_set(
        "A",
        [("TEXT", "C", 250)],
        [("x",)] * len(x_coords),
        1,
        [[[[x, 0]]] for x in x_coords],
    )
    with zipfile.ZipFile(tmp_path / "A.zip", "w", zipfile.ZIP_DEFLATED) as zip_file:
        for name, content in file_set.items():
            zip_file.writestr(name, content)
    scan = Scan(StructType.fromDDL(f"{GEOMETRY} {POINT}"), ReadOptions())
    splits = [
        Split(*ShapeSetSearch(tmp_path / "A.zip").sets(), split_index, 2)
        for split_index in range(2)
    ]
    batches = list(scan.batches(splits))
    assert [
        shape["point"][0] for batch in batches for shape in batch[GEOMETRY].to_pylist()
    ] == list(x_coords)
    assert measure_peak_memory(lambda: sum(map(len, scan.batches(splits))))[1] < 12 * MB

    digest, peak_bytes = measure_peak_memory(
        lambda: packages._sha256(f"{tmp_path}/A.zip!/A.dbf")
    )
    assert (
        digest == hashlib.sha256(file_set["A.dbf"]).hexdigest() and peak_bytes < 8 * MB
    )
