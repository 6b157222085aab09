"""Parquet tables with atomic commits, for jobs that may be interrupted and rerun."""

from __future__ import annotations

import json
import uuid
from collections import defaultdict
from collections.abc import Callable, Sequence
from functools import reduce
from typing import NamedTuple

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.types import StructType

from mapsheaf import runtime
from mapsheaf.functions.names import conform_to_schema
from mapsheaf.sources import storage

STEPS_BEFORE_COMPACTION = 32

_WRITE_ATTEMPT_COLUMN = "write_attempt"


class _Commit(NamedTuple):
    """A committed write. These four fields make up the name of its commit marker file."""

    number: str
    action: str
    folder: str
    label: str


class StoredTable:
    """A single-writer table whose readers never see a partial write.

    Each write goes to a new folder and becomes visible once its commit marker exists, so nothing is
    modified in place or deleted. A write with a ``label`` is idempotent: repeating it is a no-op.

    With ``fold``, the table is merge-on-read: appended rows update earlier ones. The function must
    reduce any subset of rows to their current state, regardless of order and even if some are already
    merged. An append then writes only its own rows, and the table is compacted periodically.
    """

    def __init__(
        self,
        spark: SparkSession,
        path: str,
        partition_by: Sequence[str] = (),
        fold: Callable[[DataFrame], DataFrame] | None = None,
    ):
        self._spark = spark
        self._partition_by = partition_by
        self._fold = fold
        self._path = runtime.qualify_path(spark, path)
        self._markers = f"{storage.normalize(self._path)}/_steps"

    def labels(self) -> set[str]:
        """Return the labels of all commits, or an empty set if the table doesn't exist yet."""
        return {commit.label for commit in self._steps()}

    def folders(self) -> list[str]:
        """Return the Parquet folders that hold the current rows."""
        return [self._location(commit.folder) for commit in self._live_steps()]

    def append(
        self,
        rows: DataFrame,
        label: str = "",
        validate: Callable[[DataFrame], None] | None = None,
    ) -> None:
        """Append rows. ``validate`` receives the rows as written, and can raise to abort the commit."""
        self._write(rows, "append", label, validate)
        if self._fold and len(self._live_steps()) > STEPS_BEFORE_COMPACTION:
            self.replace(self.read())

    def replace(self, rows: DataFrame, label: str = "") -> None:
        """Overwrite the table with ``rows``, which may be read from this table and must already be merged."""
        self._write(rows, "replace", label, None)

    def read(self) -> DataFrame:
        """Return the current rows, conformed to the schema of the latest commit."""
        commits = self._live_steps()
        if not commits:
            raise FileNotFoundError(f"No table is stored at {self._path}")
        marker_paths = (f"{self._markers}/{'-'.join(commit)}" for commit in commits)
        schemas = list(
            storage.map_concurrently(storage.read, marker_paths, self._markers)
        )
        folders_by_schema = defaultdict(list)
        for commit, schema in zip(commits, schemas):
            folders_by_schema[schema].append(commit.folder)
        dfs = [
            conform_to_schema(
                self._load(folders, _parse_schema(schema)), _parse_schema(schemas[-1])
            )
            for schema, folders in folders_by_schema.items()
        ]
        rows = reduce(DataFrame.union, dfs)
        return (
            self._fold(rows) if self._fold and commits[-1].action == "append" else rows
        )

    def _write(
        self, rows: DataFrame, action: str, label: str, validate: Callable | None
    ) -> None:
        commits = self._steps()
        if label and any(commit.label == label for commit in commits):
            return
        commit = _Commit(
            f"{len(commits):010}", action, f"s{uuid.uuid4().hex[:16]}", label
        )
        rows.write.partitionBy(*self._partition_by).parquet(
            self._location(commit.folder)
        )
        if validate:
            validate(self._load([commit.folder], rows.schema))
        storage.make_folder(self._markers)
        storage.write_atomically(
            f"{self._markers}/{'-'.join(commit)}", rows.schema.json().encode()
        )

    def _load(self, folders: Sequence[str], schema: StructType) -> DataFrame:
        reader = self._spark.read.schema(schema).option("basePath", self._path)
        with runtime.defaults(self._spark, runtime.get_listing_conf(self._spark)):
            return reader.parquet(*map(self._location, folders)).drop(
                _WRITE_ATTEMPT_COLUMN
            )

    def _location(self, folder: str) -> str:
        return f"{self._path}/{_WRITE_ATTEMPT_COLUMN}={folder}"

    def _steps(self) -> list[_Commit]:
        marker_names = (entry.base_name for entry in storage.entries(self._markers))
        return sorted(
            _Commit(*name.split("-", 3))
            for name in marker_names
            if not name.startswith(".")
        )

    def _live_steps(self) -> list[_Commit]:
        commits = self._steps()
        return commits[
            max(
                (i for i, commit in enumerate(commits) if commit.action == "replace"),
                default=0,
            ) :
        ]


def _parse_schema(schema: bytes) -> StructType:
    return StructType.fromJson(json.loads(schema)).toNullable()
