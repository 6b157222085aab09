"""Test failure recovery, idempotent reruns and incremental processing of new input."""

import os
import shutil

import pyarrow.compute as pc
import pyarrow.parquet as pq
import pytest
from pyspark.sql import functions as F
from pyspark.sql.functions import raise_error

import mapsheaf
from mapsheaf.operators.conversion import convert_archive
from mapsheaf.plans import loading, side_files, streams, updates
from mapsheaf.sources import deliveries, storage, tables
from mapsheaf.sources.packed import restore_folder, write_files
from mapsheaf.sources.tables import StoredTable
from mapsheaf.streaming.feeds import run_foreach_batch, read_table_stream
from tests.support.awkward import RULE, write_edge_case_tables
from tests.support.compare import check, rows, assert_rows_equal
from tests.support.files import make_set, save


def fail_on_commit_marker(monkeypatch, *substrings):
    """Raise on writing any table commit marker whose path contains all of ``substrings``."""
    original_write = storage.write_atomically

    def failing_write(path, content):
        if all(substring in path for substring in substrings):
            raise OSError("stopped")
        original_write(path, content)

    monkeypatch.setattr(storage, "write_atomically", failing_write)


def test_stored_table_aggregates_compacts_and_ignores_duplicate_and_failed_writes(
    spark, tmp_path, monkeypatch
):
    monkeypatch.setattr(tables, "STEPS_BEFORE_COMPACTION", 2)
    table = StoredTable(
        spark, tmp_path, fold=lambda df: df.agg(F.sum("id").alias("id"))
    )
    for batch_id in (1, 2, 2, 4, 1, 8):
        table.append(spark.range(batch_id, batch_id + 1), f"batch-{batch_id}")
    with pytest.raises(Exception, match="stopped"):
        table.replace(
            table.read().select(raise_error("stopped").cast("bigint").alias("id"))
        )
    assert rows(table.read()) == [(15,)]
    assert len(table.folders()) == 2


def test_conversion_resumes_after_failure_and_ingests_new_sets(
    spark, tmp_path, monkeypatch
):
    integer_fields = [("V", "N", 4)]
    text_fields = [("NEW", "C", 2), ("V", "C", 4)]
    archive = save(
        tmp_path / "in",
        make_set("zone=1/A_ONE", integer_fields, [(1,), (2,)], deleted=[2]),
        make_set("zone=1/A_TWO", integer_fields, [(3,)]),
    )
    fail_on_commit_marker(monkeypatch, "layer-TWO")
    with pytest.raises(OSError, match="stopped"):
        convert_archive(spark, archive, tmp_path / "out", "zone")
    monkeypatch.undo()

    save(
        tmp_path / "in",
        make_set("zone=2/B_ONE", text_fields, [("x", "four")]),
        make_set("zone=2/B_TWO", integer_fields, [(5,)]),
    )
    converted = convert_archive(spark, archive, tmp_path / "out", "zone")
    schema = "V string, NEW string, file_path string, rec bigint, zone int"
    check(
        converted["ONE"].read(),
        schema,
        [
            ("1", None, "zone=1/A_ONE.dbf", 1, 1),
            ("four", "x", "zone=2/B_ONE.dbf", 1, 2),
        ],
    )
    check(converted["TWO"].read().select("V"), None, [(3,), (5,)])
    assert converted["TWO"].read().schema["V"].metadata == {
        "fieldLength": 4,
        "decimalCount": 0,
        "fieldType": 78,
    }


def test_watched_folder_counts_late_file_once_regardless_of_name_and_mtime(
    spark, tmp_path
):
    archive = save(
        tmp_path / "in",
        make_set("region=1/Z1_ROAD_RULES", RULE, [(1, "weight", "3.5", "", "")]),
    )
    assert rows(streams.watch_road_rules(spark, archive, f"{tmp_path}/out")) == [
        (1, "weight", 1, 1, 3.5)
    ]
    save(
        tmp_path / "in",
        make_set("region=1/_Z2_ROAD_RULES", RULE, [(2, "weight", "7", "", "")] * 2),
    )
    os.utime(f"{archive}/region=1/_Z2_ROAD_RULES.dbf", (1, 1))
    assert rows(streams.watch_road_rules(spark, archive, f"{tmp_path}/out")) == [
        (1, "weight", 3, 2, 7.0)
    ]


def delete_last_commit(checkpoint_dir):
    """Simulate a stream that stopped after writing its last batch but before committing it to the checkpoint."""
    last_batch_id = max(
        int(entry.name) for entry in (checkpoint_dir / "commits").glob("[0-9]*")
    )
    for entry in (str(last_batch_id), f".{last_batch_id}.crc"):
        (checkpoint_dir / "commits" / entry).unlink()
    return last_batch_id


@pytest.mark.parametrize(
    ("job", "table", "first_files"),
    [
        (streams.stream_delivery_ingest, "delivery_files", 1),
        (streams.stream_road_upsert, "delivery_files", 2),
        (streams.stream_overdue_sets, "delivery_files", 3),
        (streams.stream_survey_counts, "places", 2),
        *(
            (streams.stream_layer_write, "places", first_files)
            for first_files in (1, 2, 3)
        ),
    ],
)
def test_stream_with_replayed_batch_and_new_rows_matches_uninterrupted_run(
    spark, tmp_path, job, table, first_files
):
    expected = rows(job(spark, str(write_edge_case_tables(tmp_path))))
    full_table = pq.read_table(tmp_path / f"{table}.parquet")
    source_dir = tmp_path / "feed" / f"{table}.parquet"
    source_dir.mkdir(parents=True)
    for part in range(4):
        pq.write_table(full_table[part::4], source_dir / f"{part}.parquet")
        if part + 1 == first_files:
            job(spark, str(source_dir.parent), tmp_path / "out")
            delete_last_commit(tmp_path / "out" / "checkpoint")
    assert_rows_equal(
        rows(job(spark, str(source_dir.parent), tmp_path / "out")), expected
    )


def test_single_file_table_is_streamed_in_multiple_batches(spark, tmp_path):
    places_path = write_edge_case_tables(tmp_path) / "places.parquet"
    batch_sizes = []
    stream_df = read_table_stream(
        spark, str(places_path), "place_id bigint", 3, f"{tmp_path}/feed"
    )
    run_foreach_batch(
        stream_df,
        f"{tmp_path}/checkpoint",
        lambda batch_df, label: batch_sizes.append(batch_df.count()),
    )
    assert (
        len(batch_sizes) == 3
        and sum(batch_sizes) == pq.read_metadata(places_path).num_rows
    )


def write_road_sets(folder, *link_ids):
    line = [[[0.0, 0.0], [1.0, 1.0]]]
    sets = (
        make_set(
            f"region={n % 2}/Z{n}_ROAD_GENERAL1",
            [("LINK_ID", "N", 4)],
            [(n,)],
            3,
            [line],
        )
        for n in link_ids
    )
    return save(folder, *sets)


def test_mirror_ingests_each_new_set_once_and_fails_on_corrupt_set(spark, tmp_path):
    def run_mirror():
        mirror_df = streams.stream_layer_mirror(spark, str(tmp_path), tmp_path / "out")
        return sorted(row.LINK_ID for row in mirror_df.collect())

    (tmp_path / "archive_files").mkdir()
    assert run_mirror() == []
    write_road_sets(tmp_path / "archive_files", 4, 6, 8)
    assert run_mirror() == [4, 6, 8]
    assert delete_last_commit(tmp_path / "out" / "checkpoint") > 0
    write_road_sets(tmp_path / "archive_files", 1, 2)
    assert run_mirror() == [1, 2, 4, 6, 8]
    # This corrupt file is synthetic test data.
    save(tmp_path / "archive_files", {"Z9_ROAD_GENERAL1.dbf": b"cut"})
    with pytest.raises(Exception, match="Z9_ROAD_GENERAL1.dbf"):
        run_mirror()


def test_shape_format_streams_folder_directly(spark, tmp_path):
    mapsheaf.register(spark)
    batches = []
    for link_ids in ((5, 7), (2,)):
        reader = spark.readStream.format("shape").options(
            ledger=f"{tmp_path}/ledger", maxBytesPerTrigger=10_000
        )
        stream_df = reader.option("shapeType", "ROAD_GENERAL1").load(
            write_road_sets(tmp_path / "in", *link_ids)
        )
        links_df = stream_df.select("LINK_ID", "region")
        run_foreach_batch(
            links_df,
            f"{tmp_path}/state",
            lambda batch_df, _: batches.append(rows(batch_df)),
            until_idle=True,
        )
    assert batches == [[(5, 1)], [(7, 1)], [(2, 0)]]


def test_road_upsert_reads_changes_once_and_ignores_stale_late_edits(
    spark, tmp_path, monkeypatch
):
    folder = str(write_edge_case_tables(tmp_path))
    log_path = tmp_path / "delivery_files.parquet"
    expected = rows(updates.road_change_upsert(spark, folder, tmp_path / "at once"))
    full_table = pq.read_table(log_path)
    newest_first = full_table.sort_by([("issued_at", "descending")])
    newest_first = newest_first.filter(
        pc.match_substring(newest_first["file_name"], "ROAD_CHANGE")
    )
    for delivered in (newest_first[: len(newest_first) // 2], full_table):
        pq.write_table(delivered, log_path)
        updates.road_change_upsert(spark, folder, tmp_path / "out")

    written_paths = set((tmp_path / "out").rglob("*"))
    monkeypatch.delattr(deliveries, "check_sets")
    assert_rows_equal(
        rows(updates.road_change_upsert(spark, folder, tmp_path / "out")), expected
    )
    assert set((tmp_path / "out").rglob("*")) == written_paths
    for name in ("unsound_sets", "unusable_edits"):
        assert_rows_equal(
            *(
                rows(StoredTable(spark, tmp_path / run / name).read())
                for run in ("out", "at once")
            )
        )


def test_rejects_side_file_that_spark_would_skip(spark, tmp_path):
    hidden_file_df = spark.createDataFrame(
        [("_b.csv", "address_id")], "file_name string, file_text string"
    )
    hidden_file_df.write.parquet(f"{tmp_path}/csv_files.parquet")
    with pytest.raises(Exception, match="would skip the file _b.csv"):
        side_files.csv_folder_read(spark, str(tmp_path))


def test_jobs_read_plain_archive_folder_in_place(spark, tmp_path):
    save(
        tmp_path / "archive_files",
        make_set("Z1_ROAD_RULES", RULE, [(1, "weight", "3.5", "", "")]),
    )
    assert rows(loading.attribute_table_read(spark, str(tmp_path))) == [
        ("Z1_ROAD_RULES.dbf", 1, 1, "weight", 3.5, None, "")
    ]


def test_restored_folder_is_refreshed_when_source_table_changes(spark, tmp_path):
    write_edge_case_tables(tmp_path)
    args = spark, str(tmp_path / "json_files.parquet"), "file_name", "file_text"
    first_folder = restore_folder(*args)
    assert restore_folder(*args) == first_folder
    shutil.copy(tmp_path / "csv_files.parquet", tmp_path / "json_files.parquet")
    assert sorted(os.listdir(storage.normalize(restore_folder(*args)))) == [
        "one.csv",
        "only header.csv",
    ]
    with pytest.raises(Exception, match="not a path inside the folder"):
        write_files(spark.createDataFrame([("../escaped", "text")]), tmp_path / "inner")
