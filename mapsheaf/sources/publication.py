"""Distributed, all-or-nothing commit protocol for any number of files in a folder.

Tasks write new files to a hidden staging folder and log each file's target path. Once everything is staged, a commit
marker pointing to the logs is written to the folder, and tasks execute the moves. If a move fails, all are rolled back.
If the application crashes, the marker remains and ``finish_interrupted`` recovers the commit. The next commit to that
folder runs this recovery automatically. Concurrent commits to the same folder are not supported.
"""

from __future__ import annotations

import json
import uuid
from collections.abc import Iterator, Sequence
from contextlib import contextmanager, nullcontext, suppress

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import (
    array,
    array_compact,
    col,
    concat,
    explode,
    isnotnull,
    left,
    length,
    lit,
    when,
)

from mapsheaf import runtime
from mapsheaf.sources import catalog, storage
from mapsheaf.sources.listing import EXTENSIONS

SUPERSEDED_FOLDER = "_superseded"
COMMIT_MARKER_FILE = "_publishing.json"
MOVES_SCHEMA = "source string, target string"

Move = tuple[str, str]

_DEPARTURES, _ARRIVALS = "departures", "arrivals"


class StagedCommit:
    """Pending changes to ``folder``, staged in the hidden ``staging`` folder."""

    def __init__(self, spark: SparkSession, folder: str, staging: str):
        self._spark = spark
        self.folder = folder
        self.staging = staging

    def add(self, moves: DataFrame) -> None:
        """Evaluate and log ``moves``. Each row has a ``source`` its task wrote under ``staging`` and a ``target``."""
        moves.write.json(
            f"{self.staging}/{_ARRIVALS}/{uuid.uuid4().hex}", compression="none"
        )

    def displace_files(self, ending: str) -> None:
        """Stage the removal of the folder's files with this suffix. They are archived under ``_superseded``."""
        if self._has_content():
            self._displace(
                catalog.find_files(self._spark, self.folder, ending).select("file_path")
            )

    def displace_sets(self) -> None:
        """Like ``displace_files``, but for every file of the folder's shapefile sets."""
        if self._has_content():
            stem = left("file_path", length("file_path") - len(".dbf"))
            present = (
                lit(True),
                isnotnull("shp_size"),
                col("has_shx"),
                col("has_prj"),
                col("has_cpg"),
            )
            paths = array(
                *(
                    when(exists, concat(stem, lit(ext)))
                    for ext, exists in zip(EXTENSIONS, present)
                )
            )
            sets_df = catalog.find_sets(self._spark, self.folder)
            self._displace(
                sets_df.select(explode(array_compact(paths)).alias("file_path"))
            )

    def _has_content(self) -> bool:
        return any(
            f"{self.folder}/{name}" != self.staging
            for name, *_ in storage.iter_entries(self.folder)
        )

    def _displace(self, files_df: DataFrame) -> None:
        roots = {
            "source": self.folder,
            "target": f"{self.folder}/{SUPERSEDED_FOLDER}/{uuid.uuid4().hex}",
        }
        moves = files_df.select(
            *(
                concat(lit(f"{root}/"), "file_path").alias(name)
                for name, root in roots.items()
            )
        )
        moves.write.json(
            f"{self.staging}/{_DEPARTURES}/{uuid.uuid4().hex}", compression="none"
        )


@contextmanager
def publishing(spark: SparkSession, folder: str) -> Iterator[StagedCommit]:
    """Stage changes to a folder inside the ``with`` block and commit them on exit, unless the block raises."""
    runtime.ship_package(spark)
    folder = storage.normalize(runtime.qualify_path(spark, folder))
    finish_interrupted(spark, folder)
    staging = storage.StagingFolder(folder)
    try:
        yield StagedCommit(spark, folder, staging.path)
        try:
            _execute_commit(spark, folder, staging.path, undo=False)
        except Exception:
            _execute_commit(spark, folder, staging.path, undo=True)
            raise
    finally:
        if not storage.exists(f"{folder}/{COMMIT_MARKER_FILE}"):
            staging.discard()


def finish_interrupted(spark: SparkSession, folder: str) -> None:
    """Complete any commit or rollback that was in progress in a folder when its writer crashed."""
    folder = storage.normalize(runtime.qualify_path(spark, folder))
    if storage.exists(f"{folder}/{COMMIT_MARKER_FILE}"):
        runtime.ship_package(spark)
        marker = json.loads(storage.read(f"{folder}/{COMMIT_MARKER_FILE}"))
        _execute_commit(
            spark, folder, storage.safe_join(folder, marker["staging"]), marker["undo"]
        )


def write_move_log(path: str, moves: Sequence[Move]) -> None:
    """Write a task's move log. It only takes effect once passed to ``commit_task_logs``."""
    lines = (
        json.dumps({"source": source, "target": target}) for source, target in moves
    )
    storage.write(path, "\n".join(lines).encode())


def commit_task_logs(staging: str, log_paths: Sequence[str]) -> None:
    """Add the move logs of successful tasks to the pending commit in ``staging``."""
    folder = f"{staging}/{_ARRIVALS}/{uuid.uuid4().hex}"
    move_all(
        [
            (log_path, f"{folder}/{index}.json")
            for index, log_path in enumerate(log_paths)
        ],
        staging,
    )


def order_moves_dbf_last(moves: Sequence[Move]) -> list[list[Move]]:
    """Split moves into two phases, with .dbf files last because the .dbf makes a set visible to readers."""
    return [
        [move for move in moves if move[0].endswith(".dbf") == is_dbf]
        for is_dbf in (False, True)
    ]


def move_all(moves: Sequence[Move], base_path: str, must_arrive: bool = False) -> None:
    """Apply moves idempotently, skipping those already completed. Existing files are never overwritten.

    Unless ``must_arrive`` is set, a move with a missing source or a conflicting target is silently skipped.
    """

    def apply_move(move: Move) -> None:
        source, target = move
        if not storage.exists(target):
            with nullcontext() if must_arrive else suppress(FileNotFoundError):
                storage.move(source, target)
        # On an object store, an interrupted move leaves the same file at both source and target.
        elif must_arrive and storage.info(source).size not in (
            None,
            storage.info(target).size,
        ):
            raise FileExistsError(f"{target} is in the way")

    list(
        storage.map_concurrently(
            storage.make_folder,
            {storage.parent(target) for _, target in moves},
            base_path,
        )
    )
    list(storage.map_concurrently(apply_move, moves, base_path))


def _execute_commit(spark: SparkSession, folder: str, staging: str, undo: bool) -> None:
    marker = {"staging": staging.rpartition("/")[2], "undo": undo}
    storage.write_atomically(
        f"{folder}/{COMMIT_MARKER_FILE}", json.dumps(marker).encode()
    )
    outgoing, incoming = (_ARRIVALS, _DEPARTURES) if undo else (_DEPARTURES, _ARRIVALS)
    _move_in_tasks(spark, f"{staging}/{outgoing}", undo, into_view=False)
    _move_in_tasks(spark, f"{staging}/{incoming}", undo, into_view=True)
    move_all(
        [(f"{folder}/{COMMIT_MARKER_FILE}", f"{staging}/finished-{uuid.uuid4().hex}")],
        folder,
    )


def _move_in_tasks(
    spark: SparkSession, log_folder: str, backwards: bool, into_view: bool
) -> None:
    subdirs = [
        f"{log_folder}/{entry.base_name}" for entry in storage.entries(log_folder)
    ]
    logs = [
        f"{path}/{file.base_name}"
        for path in subdirs
        for file in storage.entries(path)
        if file.extension == "json"
    ]
    path_keys = ("target", "source") if backwards else ("source", "target")

    def apply_move_logs(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for log_path in batch["log"].to_pylist():
                moves = [
                    tuple(map(json.loads(line).get, path_keys))
                    for line in storage.read(log_path).splitlines()
                ]
                for phase_moves in order_moves_dbf_last(moves)[
                    :: 1 if into_view else -1
                ]:
                    move_all(
                        phase_moves, log_path, must_arrive=into_view and not backwards
                    )
            yield batch

    if logs:
        logs_df = spark.createDataFrame(pa.table({"log": logs}))
        logs_df.mapInArrow(apply_move_logs, logs_df.schema).write.format("noop").mode(
            "append"
        ).save()
