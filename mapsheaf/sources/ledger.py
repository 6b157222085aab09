"""Streaming source for the ``shape`` format. Each shapefile set is read once, when its .dbf appears.

File names and timestamps can't identify new sets, and Spark gives Python sources no storage for tracking them.
Each stream therefore keeps a batch log (the ``ledger`` option): a folder where each discovery run records new sets,
grouped into tasks and batches. An offset is a batch count. Discovery runs either in the stream's planning process,
which suits archives of a few thousand sets, or in Spark jobs (``streaming.feeds.discover_sets``).
"""

from __future__ import annotations

import json
import uuid
from collections.abc import Iterator, Sequence
from itertools import batched

import pyarrow as pa
from pyspark.sql.datasource import DataSourceStreamReader, InputPartition

from mapsheaf.sources import storage
from mapsheaf.sources.scan import Scan, splits_from_json, compute_set_totals


class BatchLog:
    """Append-only log of a stream's batches. Supports only one writer at a time."""

    def __init__(self, folder: str):
        self._folder = storage.normalize(folder)
        self._sweeps: list[list[list[str]]] = []

    def batches(self) -> list[list[str]]:
        """Return the task files of each committed batch. A task file lists the splits of one task."""
        while storage.exists(self._next_sweep()):
            self._sweeps.append(json.loads(storage.read(self._next_sweep())))
        return [batch for log_entry in self._sweeps for batch in log_entry]

    def new_task_folder(self) -> str:
        return f"{self._folder}/tasks-{uuid.uuid4().hex}"

    def add(self, tasks: Sequence[str], task_bytes: float, batch_bytes: float) -> None:
        """Commit the tasks of a discovery run as batches. The task files must already be written."""
        self.batches()
        batches = list(batched(tasks, max(int(batch_bytes // task_bytes), 1)))
        storage.write_atomically(self._next_sweep(), json.dumps(batches).encode())

    def release(self) -> int:
        """Release the next pending batch to the stream, if any, and return the total number released."""
        counter_path = f"{self._folder}/released"
        n_released = (
            int(storage.read(counter_path)) if storage.exists(counter_path) else 0
        )
        if n_released < len(self.batches()):
            n_released += 1
            storage.write_atomically(counter_path, str(n_released).encode())
        return n_released

    def _next_sweep(self) -> str:
        return f"{self._folder}/sweep-{len(self._sweeps)}.json"


def paths_in(task: str) -> list[str]:
    """Return the file_path of each set listed in a task file."""
    return [split.shape_set.file_path for split in splits_from_json(storage.read(task))]


class BatchLogReader(DataSourceStreamReader):
    """Stream reader for a batch log. Also appends new sets found under ``paths`` unless ``discover`` is disabled."""

    def __init__(self, scan: Scan, paths: list[str]):
        self._scan = scan
        self._paths = paths
        self._ledger = BatchLog(scan.options.ledger)
        self._taken: set[str] = set()
        self._n_known = self._n_released = 0

    def initialOffset(self) -> dict:
        return {"batches": 0}

    def latestOffset(self) -> dict:
        if self._scan.options.discover and self._n_released >= self._n_known:
            self._discover()
        self._n_released = self._ledger.release()
        return {"batches": self._n_released}

    def partitions(self, start: dict, end: dict) -> list[InputPartition]:
        batches = self._ledger.batches()
        if not start["batches"] <= end["batches"] <= len(batches):
            raise ValueError(
                f"{self._scan.options.ledger} isn't the ledger of this stream's checkpoint"
            )
        return [
            InputPartition(task)
            for batch in batches[start["batches"] : end["batches"]]
            for task in batch
        ]

    def read(self, partition: InputPartition | None) -> Iterator[pa.RecordBatch]:
        return self._scan.batches(
            splits_from_json(storage.read(partition.value)) if partition else []
        )

    def _discover(self) -> None:
        self._note_taken()
        new_sets = [
            shape_set
            for shape_set in self._scan.options.search(self._paths).sets()
            if shape_set.file_path not in self._taken
        ]
        if new_sets:
            batch_bytes = self._scan.options.max_batch_bytes
            folder = self._ledger.new_task_folder()
            tasks = []
            task_bytes = min(
                self._scan.task_bytes(*compute_set_totals(new_sets)), batch_bytes
            )
            storage.make_folder(folder)
            for splits in self._scan.pack(new_sets, task_bytes):
                tasks.append(f"{folder}/{len(tasks)}.json")
                storage.write(tasks[-1], json.dumps(splits).encode())
            self._ledger.add(tasks, task_bytes, batch_bytes)
            self._note_taken()

    def _note_taken(self) -> None:
        batches = self._ledger.batches()
        self._taken.update(
            path
            for batch in batches[self._n_known :]
            for task in batch
            for path in paths_in(task)
        )
        self._n_known = len(batches)
