"""Batch and streaming writers for the ``shape`` format.

Tasks write complete shapefile sets to hidden staging folders. The commit then moves them into place,
with .dbf files last because the .dbf makes a set visible to readers. An overwrite deletes nothing: it
archives the folder's existing sets under ``_superseded``, which readers ignore.

By default the format commits from a single process, like Spark's default committer. ``write_layer``
uses it only to stage the sets and runs a distributed commit with Spark jobs (see ``publication``).
"""

from __future__ import annotations

import hashlib
import json
import secrets
import uuid
from collections.abc import Iterator, Sequence
from dataclasses import dataclass

import pyarrow as pa
from pyspark.sql.datasource import (
    DataSourceArrowWriter,
    DataSourceStreamArrowWriter,
    WriterCommitMessage,
)

from mapsheaf.sources import storage
from mapsheaf.sources.listing import EXTENSIONS, ShapeSetSearch
from mapsheaf.sources.options import WriteOptions
from mapsheaf.sources.publication import (
    SUPERSEDED_FOLDER,
    Move,
    commit_task_logs,
    write_move_log,
    move_all,
    order_moves_dbf_last,
)
from mapsheaf.sources.volumes import (
    DEFAULT_SET_NAME,
    SetFormat,
    StagedSet,
    stage_batches,
)

BATCH_LOG_FOLDER = "_batches"


@dataclass
class ShapeCommitMessage(WriterCommitMessage):
    """Commit message with a task's staging folder and the sets it wrote."""

    folder: storage.StagingFolder
    sets: list[StagedSet]


class ShapeWriter(DataSourceArrowWriter):
    """Batch writer that commits all staged sets or rolls back on failure."""

    def __init__(self, set_format: SetFormat, overwrite: bool):
        self._layout = set_format
        self._overwrite = overwrite

    def write(self, iterator: Iterator[pa.RecordBatch]) -> ShapeCommitMessage:
        return _stage_task_output(iterator, self._layout)

    def commit(self, messages: list[ShapeCommitMessage]) -> None:
        options = self._layout.options
        if not any(message.sets for message in messages):
            messages = [*messages, _stage_empty_set(self._layout)]
        started_phases: list[list[Move]] = []
        try:
            publish_moves = _plan_publish_moves(messages, options)
            removal_moves = _plan_removal_moves(options.path) if self._overwrite else []
            for moves in (
                *reversed(order_moves_dbf_last(removal_moves)),
                *order_moves_dbf_last(publish_moves),
            ):
                started_phases.append(moves)
                move_all(moves, options.path)
        except BaseException:
            for moves in reversed(started_phases):
                move_all([(target, source) for source, target in moves], options.path)
            raise
        finally:
            _discard_staging_folders(messages, options.path)

    def abort(self, messages: list[ShapeCommitMessage | None]) -> None:
        _discard_staging_folders(messages, self._layout.options.path)


@dataclass
class MoveLogCommitMessage(WriterCommitMessage):
    """Commit message with the path of a task's move log, or None if the task wrote no sets."""

    log: str | None


class StagingWriter(DataSourceArrowWriter):
    """Stages sets for a distributed commit. Each task reports one log path, regardless of its set count."""

    def __init__(self, set_format: SetFormat):
        self._layout = set_format

    def write(self, iterator: Iterator[pa.RecordBatch]) -> MoveLogCommitMessage:
        staged = _stage_task_output(iterator, self._layout)
        return MoveLogCommitMessage(self._log(staged) if staged.sets else None)

    def commit(self, messages: list[MoveLogCommitMessage]) -> None:
        log_paths = [message.log for message in messages if message.log]
        commit_task_logs(
            self._layout.options.staging,
            log_paths or [self._log(_stage_empty_set(self._layout))],
        )

    def _log(self, staged: ShapeCommitMessage) -> str:
        log_path = f"{staged.folder.path}/moves"
        write_move_log(log_path, _plan_publish_moves([staged], self._layout.options))
        return log_path


class ShapeStreamWriter(DataSourceStreamArrowWriter):
    """Streaming writer that appends each micro-batch exactly once.

    A batch's moves are recorded in a write-ahead log before any is applied. If Spark replays the batch
    after a restart, the logged moves are completed and the retry's output is discarded.
    """

    def __init__(self, set_format: SetFormat, checkpoint_location: str):
        self._layout = set_format
        stream_id = hashlib.sha256(
            storage.read(f"{storage.normalize(checkpoint_location)}/metadata")
        ).hexdigest()
        self._log = f"{set_format.options.path}/{BATCH_LOG_FOLDER}/{stream_id[:32]}"

    def write(self, iterator: Iterator[pa.RecordBatch]) -> ShapeCommitMessage:
        return _stage_task_output(iterator, self._layout)

    def commit(self, messages: list[ShapeCommitMessage], batchId: int) -> None:
        options = self._layout.options
        log_path = f"{self._log}/{batchId}.json"
        if storage.exists(log_path):
            publish_moves = json.loads(storage.read(log_path))
        else:
            publish_moves = _plan_publish_moves(messages, options)
            storage.make_folder(self._log)
            storage.write_atomically(log_path, json.dumps(publish_moves).encode())
        for moves in order_moves_dbf_last(publish_moves):
            move_all(moves, options.path)
        _discard_staging_folders(messages, options.path)

    def abort(self, messages: list[ShapeCommitMessage | None], batchId: int) -> None:
        # Keep the staged files once the moves are logged, because the retry will publish them.
        if not storage.exists(f"{self._log}/{batchId}.json"):
            _discard_staging_folders(messages, self._layout.options.path)


def _stage_task_output(
    batches: Iterator[pa.RecordBatch], set_format: SetFormat
) -> ShapeCommitMessage:
    folder = storage.StagingFolder(
        set_format.options.staging or set_format.options.path
    )
    try:
        return ShapeCommitMessage(
            folder, stage_batches(batches, set_format, folder.path)
        )
    except BaseException:
        folder.discard()
        raise


def _stage_empty_set(set_format: SetFormat) -> ShapeCommitMessage:
    """Stage a header-only set so that an empty layer still has a readable schema."""
    folder = storage.StagingFolder(
        set_format.options.staging or set_format.options.path
    )
    return ShapeCommitMessage(
        folder, [set_format.stage(DEFAULT_SET_NAME, [], f"{folder.path}/0")]
    )


def _plan_publish_moves(
    messages: Sequence[ShapeCommitMessage], options: WriteOptions
) -> list[Move]:
    """Plan each staged set's move to ``<set name>V<number>_<layer>``. A random write ID prevents name collisions."""
    write_id = 10**19 + secrets.randbelow(9 * 10**19)
    layer_suffix = "" if options.layer is None else f"_{options.layer}"
    return [
        (
            staged.location + ext,
            storage.safe_join(
                options.path, f"{staged.name}V{write_id}{index}{layer_suffix}{ext}"
            ),
        )
        for index, staged in enumerate(
            staged for message in messages for staged in message.sets
        )
        for ext in staged.endings
    ]


def _plan_removal_moves(folder: str) -> list[Move]:
    archive_folder = f"{folder}/{SUPERSEDED_FOLDER}/{uuid.uuid4().hex}"
    moves = []
    for shape_set in ShapeSetSearch(folder).sets():
        present = (
            True,
            shape_set.shp_size is not None,
            shape_set.has_shx,
            shape_set.has_prj,
            shape_set.has_cpg,
        )
        target = f"{archive_folder}/{shape_set.file_path.removesuffix('.dbf')}"
        moves += [
            (shape_set.location + ext, target + ext)
            for ext, exists in zip(EXTENSIONS, present)
            if exists
        ]
    return moves


def _discard_staging_folders(
    messages: Sequence[ShapeCommitMessage | None], base_path: str
) -> None:
    folders = [message.folder for message in messages if message is not None]
    list(storage.map_concurrently(storage.StagingFolder.discard, folders, base_path))
