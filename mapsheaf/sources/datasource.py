"""The ``shape`` data source for ``spark.read``, ``readStream``, ``df.write`` and ``writeStream``.

By default it lists the files and reads their headers during query planning, which suits archives
of a few thousand sets. With the ``index`` option it instead uses a schema and tasks precomputed by
Spark jobs (see ``catalog``); ``layers.read_layer`` chooses between the two.
"""

from __future__ import annotations

import json
import threading
import weakref
from collections.abc import Iterator
from functools import cached_property

import pyarrow as pa
from pyspark.sql import SparkSession
from pyspark.sql.datasource import (
    DataSource,
    DataSourceArrowWriter,
    DataSourceReader,
    InputPartition,
)
from pyspark.sql.types import StructType

from mapsheaf import model, runtime
from mapsheaf.sources import dbf, storage
from mapsheaf.sources.catalog import list_index_files
from mapsheaf.sources.ledger import BatchLogReader
from mapsheaf.sources.listing import ShapeSet, parse_partition_values
from mapsheaf.sources.options import FORMAT_NAME, ReadOptions, WriteOptions
from mapsheaf.sources.scan import (
    Scan,
    read_headers,
    splits_from_json,
    compute_set_totals,
)
from mapsheaf.sources.schema import (
    NO_SETS_MESSAGE,
    validate_read_schema,
    infer_partition_columns,
    geometry_pseudo_field,
    merge_schema,
)
from mapsheaf.sources.sink import ShapeStreamWriter, ShapeWriter, StagingWriter
from mapsheaf.sources.volumes import SetFormat

INDEX_SCHEMA_FILE = "_schema.json"
# Option for passing the sets as JSON when the caller has already listed them.
LISTING_OPTION = "listing"

_registration_lock = threading.Lock()
_registered_sessions: weakref.WeakSet = weakref.WeakSet()


def register(spark: SparkSession) -> None:
    """Register the ``shape`` format with a session, for use in the DataFrame API and SQL."""
    with _registration_lock:
        if spark not in _registered_sessions:
            runtime.ship_package(spark)
            with runtime.activated(spark):
                spark.dataSource.register(ShapeDataSource)
            _registered_sessions.add(spark)


class ShapeDataSource(DataSource):
    """Shapefile sets as a table: one row per .dbf record, with the shape at the same position."""

    @classmethod
    def name(cls) -> str:
        return FORMAT_NAME

    def schema(self) -> StructType:
        options = ReadOptions.parse(self.options)
        if options.index:
            return StructType.fromJson(
                json.loads(storage.read(f"{options.index}/{INDEX_SCHEMA_FILE}"))
            )
        if not self._sets:
            raise FileNotFoundError(NO_SETS_MESSAGE)
        partition_columns = infer_partition_columns(
            parse_partition_values(shape_set.file_path) for shape_set in self._sets
        )
        return merge_schema(
            self._offers(options.wants_geometry), partition_columns, options
        )

    def reader(self, schema: StructType) -> DataSourceReader:
        validate_read_schema(schema)
        scan = Scan(schema, ReadOptions.parse(self.options))
        if scan.options.index:
            return _IndexedReader(scan)
        # Spark serializes this object for every task, so drop the cached listing from it.
        reader = _ListingReader(scan, self._sets)
        del self._sets
        return reader

    def streamReader(self, schema: StructType) -> BatchLogReader:
        validate_read_schema(schema)
        scan = Scan(schema, ReadOptions.parse(self.options))
        if not scan.options.ledger:
            raise ValueError(
                "A shape stream needs the option ledger: a folder in which it notes the sets it has taken"
            )
        return BatchLogReader(scan, self._paths())

    def writer(self, schema: StructType, overwrite: bool) -> DataSourceArrowWriter:
        set_format = SetFormat(schema, WriteOptions.parse(self.options))
        return (
            StagingWriter(set_format)
            if set_format.options.staging
            else ShapeWriter(set_format, overwrite)
        )

    def streamWriter(self, schema: StructType, overwrite: bool) -> ShapeStreamWriter:
        if overwrite or not self.options.get("checkpointLocation"):
            raise ValueError(
                "A shape stream needs append mode and the option checkpointLocation"
            )
        set_format = SetFormat(schema, WriteOptions.parse(self.options))
        return ShapeStreamWriter(set_format, self.options["checkpointLocation"])

    @cached_property
    def _sets(self) -> list[ShapeSet]:
        if LISTING_OPTION in self.options:
            return [
                ShapeSet(*row) for row in json.loads(self.options.pop(LISTING_OPTION))
            ]
        return ReadOptions.parse(self.options).search(self._paths()).sets()

    def _paths(self) -> list[str]:
        paths = json.loads(self.options.get("paths", "[]"))
        if self.options.get("path"):
            paths.append(self.options["path"])
        if not paths:
            raise ValueError("A path to read from is required")
        return paths

    def _offers(self, with_shapes: bool) -> list[tuple[dbf.Field, str]]:
        first_seen: dict[dbf.Field, str] = {}
        headers = storage.map_concurrently(
            lambda shape_set: read_headers(shape_set, with_shapes),
            self._sets,
            self._sets[0].location,
        )
        for shape_set, (dbf_header, shp_header) in zip(self._sets, headers):
            for field in dbf_header.fields:
                first_seen.setdefault(field, shape_set.file_path)
            family = model.shape_code_to_family(shp_header and shp_header.code)
            if family != model.NO_FAMILY:
                first_seen.setdefault(
                    geometry_pseudo_field(family), shape_set.file_path
                )
        return list(first_seen.items())


class _ListingReader(DataSourceReader):
    """A reader whose input partitions each contain their own splits."""

    def __init__(self, scan: Scan, sets: list[ShapeSet]):
        self._scan, self._sets = scan, sets

    def __getstate__(self) -> dict:
        return {"_scan": self._scan}

    def partitions(self) -> list[InputPartition]:
        tasks = self._scan.pack(
            self._sets, self._scan.task_bytes(*compute_set_totals(self._sets))
        )
        return [InputPartition(splits) for splits in tasks]

    def read(self, partition: InputPartition | None) -> Iterator[pa.RecordBatch]:
        return self._scan.batches(partition.value if partition else [])


class _IndexedReader(DataSourceReader):
    """A reader whose input partitions each reference an index file that lists their splits."""

    def __init__(self, scan: Scan):
        self._scan = scan

    def partitions(self) -> list[InputPartition]:
        return [
            InputPartition(index_file)
            for index_file in list_index_files(self._scan.options.index)
        ]

    def read(self, partition: InputPartition | None) -> Iterator[pa.RecordBatch]:
        return self._scan.batches(
            splits_from_json(storage.read(partition.value)) if partition else []
        )
