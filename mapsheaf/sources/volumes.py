"""Per-task write logic: encode Arrow batches and stage them as size-limited shapefile sets."""

from __future__ import annotations

import os
import pickle
import tempfile
from collections.abc import Iterable, Iterator
from contextlib import ExitStack
from typing import IO, NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql.types import StructType

from mapsheaf import model
from mapsheaf.kernels import ragged, rings, shapes
from mapsheaf.sources import attributes, dbf, shp, storage
from mapsheaf.sources.options import WriteOptions

DEFAULT_SET_NAME = "part"
# A task's buffered records spill to a temporary file once they exceed this size.
SPOOL_MEMORY_BYTES = 4 << 20


class StagedSet(NamedTuple):
    """Fully written but uncommitted files, and the set name they will be committed under."""

    name: str
    location: str
    endings: tuple[str, ...]


class _EncodedRecords(NamedTuple):
    """Encoded features: one row of .dbf bytes each, plus their .shp bytes, sizes and extents."""

    rows: np.ndarray
    shapes: np.ndarray
    sizes: np.ndarray
    extents: np.ndarray

    def cut(self, count: int) -> tuple[_EncodedRecords, _EncodedRecords]:
        byte_offset = self.sizes[:count].sum()
        return (
            _EncodedRecords(
                self.rows[:count],
                self.shapes[:byte_offset],
                self.sizes[:count],
                self.extents[:count],
            ),
            _EncodedRecords(
                self.rows[count:],
                self.shapes[byte_offset:],
                self.sizes[count:],
                self.extents[count:],
            ),
        )


class _SpooledChunk:
    """A chunk of records written to ``spool``. Only the metadata needed for file headers stays in memory."""

    def __init__(self, records: _EncodedRecords, spool: IO[bytes]):
        self.n_records = len(records.rows)
        self.shape_bytes = records.shapes.nbytes
        self.extent = shp.merge_extents(records.extents)
        self._spool = spool
        self._position = spool.seek(0, os.SEEK_END)
        pickle.dump(records, spool, pickle.HIGHEST_PROTOCOL)

    def load(self) -> _EncodedRecords:
        self._spool.seek(self._position)
        return pickle.load(self._spool)


class SetFormat:
    """The .dbf fields and shape type code used to write a DataFrame. Raises if the schema is unsupported."""

    def __init__(self, schema: StructType, options: WriteOptions):
        self.options = options
        self._columns = [
            column
            for column in schema
            if column.name not in (model.GEOMETRY, model.SET_NAME)
        ]
        self.fields = attributes.to_dbf_fields(self._columns)
        self._family = self._code = None
        if model.GEOMETRY in schema.names:
            self._family = model.data_type_to_family(schema[model.GEOMETRY].dataType)
            self._code = (
                model.SHAPE_CODES[self._family] + model.Z_CODE_OFFSET * options.with_z
            )

    def encode(self, batch: pa.RecordBatch) -> _EncodedRecords:
        deletion_flags = np.full((batch.num_rows, 1), ord(" "), np.uint8)
        encoded_columns = [
            attributes.encode(batch[column.name], field, self.options)
            for column, field in zip(self._columns, self.fields)
        ]
        rows = np.hstack([deletion_flags, *encoded_columns])
        if self._family is None:
            return _records_without_shapes(rows)
        geometries = shapes.from_arrow(
            batch[model.GEOMETRY], self._family, self.options.with_z
        )
        if self._family == model.POLYGON:
            geometries = rings.orient_rings(geometries)
        return _EncodedRecords(rows, *shp.encode(geometries, self._code))

    def stage(self, name: str, chunks: list[_SpooledChunk], location: str) -> StagedSet:
        """Write the files of one set chunk by chunk. With no chunks, the set contains only headers."""
        with ExitStack() as stack:
            files = {}
            for extension, header in self._beginnings(chunks).items():
                files[extension] = stack.enter_context(
                    storage.create_file(location + extension)
                )
                files[extension].write(header)
            n_records = shape_bytes = 0
            for chunk in chunks:
                records = chunk.load()
                files[".dbf"].write(records.rows.ravel())
                if self._family is not None:
                    files[".shx"].write(
                        shp.number_records(
                            records.shapes, records.sizes, n_records, shape_bytes
                        )
                    )
                    files[".shp"].write(records.shapes)
                n_records, shape_bytes = (
                    n_records + chunk.n_records,
                    shape_bytes + chunk.shape_bytes,
                )
            files[".dbf"].write(dbf.END_OF_FILE)
        return StagedSet(name, location, tuple(files))

    def _beginnings(self, chunks: list[_SpooledChunk]) -> dict[str, bytes]:
        """Return each file's header (the full content for .cpg and .prj), keyed by extension."""
        n_records = sum(chunk.n_records for chunk in chunks)
        headers = {".dbf": dbf.encode_header(self.fields, n_records)}
        if self._family is not None:
            extents = np.reshape([chunk.extent for chunk in chunks], (-1, 6))
            headers |= shp.build_file_headers(
                self._code,
                n_records,
                sum(chunk.shape_bytes for chunk in chunks),
                extents,
            )
        if self.options.encoding != dbf.LATIN_1:
            headers[".cpg"] = self.options.encoding.encode()
        if self.options.projection:
            headers[".prj"] = self.options.projection.encode()
        return headers


def stage_batches(
    batches: Iterable[pa.RecordBatch], set_format: SetFormat, folder: str
) -> list[StagedSet]:
    """Write a task's rows to ``folder``, one set per set name, rolling over to a new set at the file size limit.

    Headers come first in a file but depend on all its records, and object stores can't seek, so each
    set is buffered locally until it is complete. When too much is buffered, the least recently used
    set is flushed, so input that is sorted by set name is never split unnecessarily.
    """
    staged_sets: list[StagedSet] = []
    buffers: dict[str, _SetBuffer] = {}

    def flush(name: str, buffer: _SetBuffer) -> None:
        staged_sets.append(
            set_format.stage(name, buffer.pieces, f"{folder}/{len(staged_sets)}")
        )

    with tempfile.SpooledTemporaryFile(SPOOL_MEMORY_BYTES) as spool:
        for batch in batches:
            for name, records in _group_by_set_name(batch, set_format):
                buffer = buffers.pop(name, None) or _SetBuffer(set_format, spool)
                while len((records := buffer.fill(records)).rows):
                    flush(name, buffer)
                    if not buffers:
                        spool.truncate(0)
                    buffer = _SetBuffer(set_format, spool)
                buffers[name] = buffer
            excess_bytes = (
                sum(buffer.size for buffer in buffers.values())
                - set_format.options.max_file_bytes
            )
            for name in list(buffers)[:-1]:
                if excess_bytes > 0:
                    excess_bytes -= buffers[name].size
                    flush(name, buffers.pop(name))
        for name, buffer in buffers.items():
            flush(name, buffer)
    return staged_sets


class _SetBuffer:
    """Buffers the records of one set until it is flushed."""

    def __init__(self, set_format: SetFormat, spool: IO[bytes]):
        self.pieces: list[_SpooledChunk] = []
        self.size = 0
        self._spool = spool
        max_file_bytes = set_format.options.max_file_bytes
        self._dbf_room = (
            max_file_bytes
            - len(dbf.encode_header(set_format.fields, 0))
            - len(dbf.END_OF_FILE)
        )
        self._shp_room = max_file_bytes - shp.HEADER_BYTES

    def fill(self, records: _EncodedRecords) -> _EncodedRecords:
        """Buffer as many records as fit (at least one if the buffer is empty) and return the remainder."""
        max_shapes = np.searchsorted(np.cumsum(records.sizes), self._shp_room, "right")
        count = max(
            min(max_shapes, self._dbf_room // records.rows.shape[1]),
            0 if self.pieces else 1,
        )
        accepted, remaining = records.cut(count)
        self.pieces.append(_SpooledChunk(accepted, self._spool))
        self.size += accepted.rows.nbytes + accepted.shapes.nbytes
        self._dbf_room -= accepted.rows.nbytes
        self._shp_room -= accepted.shapes.nbytes
        return remaining


def _group_by_set_name(
    batch: pa.RecordBatch, set_format: SetFormat
) -> Iterator[tuple[str, _EncodedRecords]]:
    if not batch.num_rows:
        return
    if model.SET_NAME not in batch.schema.names:
        yield DEFAULT_SET_NAME, set_format.encode(batch)
        return
    names = batch[model.SET_NAME].fill_null(DEFAULT_SET_NAME).dictionary_encode()
    name_indices = names.indices.to_numpy()
    if ragged.run_start_mask(name_indices).sum() > len(names.dictionary):
        batch = batch.take(np.argsort(name_indices, kind="stable"))
    remaining = set_format.encode(batch)
    for name, count in zip(names.dictionary.to_pylist(), np.bincount(name_indices)):
        records, remaining = remaining.cut(count)
        yield name, records


def _records_without_shapes(rows: np.ndarray) -> _EncodedRecords:
    return _EncodedRecords(
        rows,
        np.empty(0, np.uint8),
        np.zeros(len(rows), np.int64),
        np.full((len(rows), 6), np.nan),
    )
