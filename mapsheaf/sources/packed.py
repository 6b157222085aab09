"""Restore tables that store one file per row to a folder, or catalog them in place."""

from __future__ import annotations

import hashlib
from collections.abc import Iterator

import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, concat, conv, greatest, length, lit

from mapsheaf import runtime
from mapsheaf.functions import names
from mapsheaf.sources import catalog, shp, storage


def write_files(files_df: DataFrame, folder: str) -> None:
    """Write each (relative path, content) row as a file under ``folder``.

    Files are written atomically, so tasks can be retried and the folder can be watched during the write.
    """
    folder = storage.normalize(runtime.qualify_path(files_df.sparkSession, folder))

    def write_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        created_folders: set[str] = set()
        for batch in batches:
            targets = [
                storage.safe_join(folder, path) for path in batch["path"].to_pylist()
            ]
            missing_folders = set(map(storage.parent, targets)) - created_folders
            list(storage.map_concurrently(storage.make_folder, missing_folders, folder))
            created_folders |= missing_folders
            contents = zip(
                targets, (content.as_buffer() for content in batch["content"])
            )
            list(
                storage.map_concurrently(
                    lambda file: storage.write_atomically(*file), contents, folder
                )
            )
            yield pa.record_batch({"n_files": [len(targets)]})

    runtime.ship_package(files_df.sparkSession)
    storage.make_folder(folder)
    binary_df = files_df.toDF("path", "content").withColumn(
        "content", col("content").cast("binary")
    )
    with runtime.defaults(files_df.sparkSession, runtime.SMALL_BATCH_CONF):
        binary_df.mapInArrow(write_partition, "n_files bigint").write.format(
            "noop"
        ).mode("append").save()


def restore_folder(
    spark: SparkSession, table: str, path_column: Column | str, content_column: str
) -> str:
    """Extract the files in a Parquet table to a subfolder of the application's shared folder and return its path.

    Each version of a table is restored once per application, and all of its jobs reuse that folder.
    """
    table = runtime.qualify_path(spark, table)
    cache_key = repr(
        (table, path_column, content_column, _list_file_stats(storage.normalize(table)))
    )
    folder = f"{runtime.shared_folder(spark)}/restored-{hashlib.sha256(cache_key.encode()).hexdigest()[:16]}"
    if not storage.exists(f"{folder}.complete"):
        files_df = spark.read.parquet(table).select(path_column, content_column)
        write_files(runtime.ensure_parallelism(files_df), folder)
        storage.write(f"{folder}.complete")
    return folder


def build_packed_catalog(files_df: DataFrame, with_shapes: bool = True) -> DataFrame:
    """Build the header catalog of a table with file_path and file_bytes columns, without restoring its files.

    Returns one row per set, with the other columns of its .dbf row. Contents are cut down to headers during the scan.
    """
    content = col("file_bytes")
    # The .dbf header length is stored little-endian in bytes 9 and 10 (1-based).
    header_length = conv(
        F.hex(concat(content.substr(10, 1), content.substr(9, 1))), 16, 10
    ).try_cast("int")
    dbf_df = files_df.where(col("file_path").endswith(".dbf")).withColumns(
        {
            "dbf_head": content.substr(lit(1), greatest(header_length, lit(32))),
            "dbf_size": length(content),
        }
    )
    shp_df = files_df.where(
        col("file_path").endswith(".shp") & lit(with_shapes)
    ).select(
        concat(names.strip_extension(col("file_path")), lit(".dbf")).alias("file_path"),
        content.substr(1, shp.HEADER_BYTES).alias("shp_head"),
        length(content).alias("shp_size"),
    )
    return catalog.with_packed_headers(
        dbf_df.drop("file_bytes").join(shp_df, "file_path", "left")
    )


def _list_file_stats(path: str) -> list[tuple]:
    """Return the path, size and modification time of a file, or of every file under a folder."""
    path_info = storage.info(path)
    stats = []
    for entry in [path_info] if path_info.is_file else storage.entries(path):
        if entry.is_file:
            stats.append((entry.path, entry.size, entry.mtime_ns))
        else:
            stats += _list_file_stats(f"{path}/{entry.base_name}")
    return sorted(stats)
