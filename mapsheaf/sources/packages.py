"""Write ZIP packages, the usual distribution format for shapefiles, and list their entries."""

from __future__ import annotations

import hashlib
import shutil
import uuid
import zipfile
from collections.abc import Iterator
from itertools import chain

import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    collect_list,
    concat,
    length,
    lit,
    sort_array,
    substr,
    substring_index,
)

from mapsheaf import runtime
from mapsheaf.sources import catalog, storage
from mapsheaf.sources.publication import MOVES_SCHEMA, publishing
from mapsheaf.sources.scan import OPEN_COST_BYTES

# Minimum and maximum bytes that one task compresses or decompresses.
BYTES_PER_TASK = (4 << 20, 256 << 20)


def write_packages(files_df: DataFrame, package_path: Column, folder: str) -> None:
    """Overwrite the packages in ``folder``, adding each ``find_files`` row to ``package_path`` under its base name.

    Only paths are shuffled; tasks stream each file's content into its package.
    """
    files_by_package = files_df.repartition(
        _compute_task_count(files_df), package_path
    ).groupBy(package_path.alias("package"))
    with publishing(files_df.sparkSession, folder) as commit:
        target, staging = commit.folder, commit.staging

        def write_package(package: dict) -> dict:
            staged_path = f"{staging}/{uuid.uuid4().hex}"
            with storage.create_file(staged_path) as output, zipfile.ZipFile(
                output, "w", zipfile.ZIP_DEFLATED
            ) as archive:
                for path in package["paths"]:
                    with storage.open_file(path) as file:
                        needs_zip64 = file.size() > zipfile.ZIP64_LIMIT // 2
                        with archive.open(
                            path.rpartition("/")[2], "w", force_zip64=needs_zip64
                        ) as entry:
                            shutil.copyfileobj(file, entry, storage.SMALL_FILE_BYTES)
            return {
                "source": staged_path,
                "target": storage.safe_join(target, package["package"]),
            }

        def write_partition(
            batches: Iterator[pa.RecordBatch],
        ) -> Iterator[pa.RecordBatch]:
            for batch in chain.from_iterable(map(runtime.small_slices, batches)):
                yield pa.RecordBatch.from_pylist(
                    list(
                        storage.map_concurrently(
                            write_package, batch.to_pylist(), target
                        )
                    )
                )

        commit.displace_files(storage.ZIP_EXTENSION)
        commit.add(
            files_by_package.agg(
                sort_array(collect_list("path")).alias("paths")
            ).mapInArrow(write_partition, MOVES_SCHEMA)
        )


def read_package_entries(spark: SparkSession, folder: str) -> DataFrame:
    """Checksum each ZIP entry under ``folder``, returning file_path, package_path, entry_name, n_bytes and sha256."""

    def add_checksums(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            checksums = [_sha256(path) for path in batch["path"].to_pylist()]
            yield batch.append_column("sha256", pa.array(checksums))

    separator = f"{storage.ZIP_PATH_MARKER}/"
    entries_df = catalog.find_files(spark, folder, packages=True).where(
        col("file_path").contains(separator)
    )
    checksums_df = entries_df.repartition(_compute_task_count(entries_df)).mapInArrow(
        add_checksums, f"{entries_df.schema.toDDL()}, sha256 string"
    )
    package_stem = substring_index("file_path", separator, 1)
    return checksums_df.select(
        "file_path",
        concat(package_stem, lit(storage.ZIP_EXTENSION)).alias("package_path"),
        substr("file_path", length(package_stem) + len(separator) + 1).alias(
            "entry_name"
        ),
        "n_bytes",
        "sha256",
    )


def _sha256(path: str) -> str:
    digest = hashlib.sha256()
    with storage.open_stream(path) as file:
        while chunk := file.read(storage.SMALL_FILE_BYTES):
            digest.update(chunk)
    return digest.hexdigest()


def _compute_task_count(files_df: DataFrame) -> int:
    (cost_bytes,) = files_df.agg(F.sum(col("n_bytes") + OPEN_COST_BYTES)).first()
    return runtime.compute_task_count(
        files_df.sparkSession, cost_bytes or 0, *BYTES_PER_TASK
    )
